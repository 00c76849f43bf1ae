-- Lending per sector.
-- uses: lending_panel
SELECT qcew_industry_code, sector_name, count(*) AS row_count, count(DISTINCT state_fips) AS states,
    count(DISTINCT county_fips) AS counties, sum(sba_loan_count)::BIGINT AS loans,
    sum(sba_gross_approval_amount)::DECIMAL(28, 2) AS gross_approval_amount,
    sum(active_lender_count)::BIGINT AS active_lenders, avg(lender_hhi_by_amount) AS avg_hhi_amount,
    avg(top_lender_share_by_amount) AS avg_top_lender_share_amount
FROM lending_panel GROUP BY ALL
