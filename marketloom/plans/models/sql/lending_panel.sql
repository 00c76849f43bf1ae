-- Lending totals, top lender and concentration per market-quarter.
-- uses: usable_loans, lender_market_shares
WITH markets AS (
    SELECT state_fips, state_abbr, state_name, county_fips, qcew_industry_code, sector_code, sector_name,
        year, quarter, period_id, list(usable_loans) AS loans, count(*) AS n, (100 * sum(gross))::HUGEINT AS cents
    FROM usable_loans GROUP BY ALL
),
lenders AS (
    SELECT county_fips, qcew_industry_code, year, quarter, count(*) AS lender_count,
        arg_min(s, lender_position) AS top,
        sum((100 * lender_gross_approval_amount)::HUGEINT * (100 * lender_gross_approval_amount)::HUGEINT) AS squares,
        sum(lender_loan_count * lender_loan_count) AS count_squares
    FROM lender_market_shares s GROUP BY ALL
)
SELECT 'sba_lending_v1' AS model_version, markets.* EXCLUDE (loans, n, cents),
    n AS sba_loan_count,
    list_sum([l.gross FOR l IN loans])::DECIMAL(28, 2) AS sba_gross_approval_amount,
    list_sum([ifnull(l.initial_approval_amount, l.gross) FOR l IN loans])::DECIMAL(28, 2)
        AS sba_initial_approval_amount,
    list_sum([ifnull(l.current_approval_amount, l.gross) FOR l IN loans])::DECIMAL(28, 2)
        AS sba_current_approval_amount,
    list_sum([ifnull(l.jobs_supported, 0) FOR l IN loans])::BIGINT AS sba_jobs_supported,
    ifnull(lender_count, 0) AS active_lender_count,
    n - list_count([l.lender_name FOR l IN loans]) AS loans_missing_lender_name,
    ROUNDED{cents; 100 * len([1 FOR l IN loans IF l.gross <> 0]); 2}::DECIMAL(18, 2) AS avg_gross_loan_amount,
    top.lender_name AS top_lender_name, top.lender_loan_count AS top_lender_loan_count,
    top.lender_gross_approval_amount AS top_lender_gross_approval_amount,
    ROUNDED{top.lender_loan_count; n; 4} AS top_lender_share_by_count,
    ROUNDED{100 * top.lender_gross_approval_amount; cents; 4} AS top_lender_share_by_amount,
    ROUNDED{squares; cents * cents; 4} AS lender_hhi_by_amount,
    ROUNDED{count_squares; n * n; 4} AS lender_hhi_by_count,
    CASE WHEN squares IS NULL OR cents = 0 THEN 'unknown'
        WHEN 100 * squares < 15 * cents * cents THEN 'fragmented'
        WHEN 100 * squares < 25 * cents * cents THEN 'moderate_concentration'
        ELSE 'high_concentration' END AS lender_concentration_tier,
    list_min([l.approval_date FOR l IN loans]) AS first_approval_date,
    list_max([l.approval_date FOR l IN loans]) AS latest_approval_date
FROM markets LEFT JOIN lenders USING (county_fips, qcew_industry_code, year, quarter)
