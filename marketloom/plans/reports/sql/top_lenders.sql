-- The 25 lenders with the most dollars where they lead.
-- uses: lending_panel
WITH leaders AS (
    SELECT top_lender_name, count(*) AS row_count, sum(top_lender_loan_count)::BIGINT AS loans,
        sum(top_lender_gross_approval_amount)::DECIMAL(28, 2) AS gross_approval_amount,
        count(DISTINCT state_fips) AS states, count(DISTINCT county_fips) AS counties,
        count(DISTINCT qcew_industry_code) AS sectors
    FROM lending_panel WHERE active_lender_count > 0 GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY gross_approval_amount DESC, top_lender_name)::INT AS list_position, *
FROM leaders QUALIFY list_position <= 25
