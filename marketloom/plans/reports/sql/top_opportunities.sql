-- The 25 best markets of the last quarter.
-- uses: latest_mart
SELECT row_number() OVER (ORDER BY final_opportunity_score DESC, county_fips, qcew_industry_code)::INT AS list_position,
    state_abbr, county_fips, qcew_industry_code, year, quarter, sector_name, qtrly_estabs,
    COLUMNS('(growth|underserved|fragmentation|opportunity)_score$'), opportunity_tier,
    COLUMNS('^sba_(loan_count|gross)'), top_lender_name, recommendation
FROM latest_mart QUALIFY list_position <= 25
