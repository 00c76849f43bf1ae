-- Lending per quarter.
-- uses: lending_panel
SELECT year, quarter, period_id, count(*) AS row_count, count(DISTINCT state_fips) AS states,
    count(DISTINCT county_fips) AS counties, count(DISTINCT qcew_industry_code) AS sectors,
    sum(sba_loan_count)::BIGINT AS loans, sum(sba_gross_approval_amount)::DECIMAL(28, 2) AS gross_approval_amount,
    sum(active_lender_count)::BIGINT AS active_lenders
FROM lending_panel GROUP BY ALL
