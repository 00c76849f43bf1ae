-- The last quarter's markets with loans, by final score and dollars.
-- uses: latest_mart
SELECT row_number() OVER (ORDER BY final_opportunity_score DESC, sba_gross_approval_amount DESC, county_fips,
        qcew_industry_code)::INT AS list_position,
    state_abbr, county_fips, qcew_industry_code, year, quarter, sector_name, final_opportunity_score,
    COLUMNS('^sba_(loan_count|gross)|^active_|^top_lender_(name|share)'), lender_hhi_by_amount,
    lender_concentration_tier
FROM latest_mart
WHERE sba_loan_count > 0
