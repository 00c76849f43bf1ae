-- The lending panel over the folded loans, and how many of them the fold recovered.
-- uses: usable_loans = folded_usable_loans, lending_panel
SELECT county_fips, qcew_industry_code, year, quarter, sba_loan_count, recovered_loans, sba_gross_approval_amount,
    active_lender_count, top_lender_name, lender_hhi_by_amount, lender_concentration_tier
FROM lending_panel
NATURAL JOIN (
    SELECT county_fips, qcew_industry_code, period_id, count(*) FILTER (NOT has_sector_mapping) AS recovered_loans
    FROM usable_loans GROUP BY ALL
)
