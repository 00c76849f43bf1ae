-- The mart over one state's source files.
-- uses: qcew_raw = one_state_census, loans_raw = one_state_loans, opportunity_mart
SELECT state_fips, county_fips, qcew_industry_code, year, quarter, qtrly_estabs, COLUMNS('^sba_(loan_count|gross)'),
    top_lender_name, COLUMNS('(growth|^lending_penetration|underserved|opportunity)_score$'), opportunity_tier
FROM opportunity_mart
