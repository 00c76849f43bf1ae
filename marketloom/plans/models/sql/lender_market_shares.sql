-- Each lender's part in each market-quarter.
-- uses: usable_loans
WITH lenders AS (
    SELECT county_fips, qcew_industry_code, year, quarter, lender_name,
        count(*) AS lender_loan_count, sum(gross)::DECIMAL(28, 2) AS lender_gross_approval_amount
    FROM usable_loans GROUP BY ALL
)
SELECT *,
    lender_loan_count / sum(lender_loan_count) OVER market AS lender_share_by_count,
    lender_gross_approval_amount::DOUBLE / nullif(sum(lender_gross_approval_amount) OVER market, 0)
        AS lender_share_by_amount,
    row_number() OVER (market ORDER BY lender_name IS NULL, lender_gross_approval_amount DESC,
        lender_loan_count DESC, lender_name)::INT AS lender_position
FROM lenders
WINDOW market AS (PARTITION BY county_fips, qcew_industry_code, year, quarter)
QUALIFY lender_name IS NOT NULL
