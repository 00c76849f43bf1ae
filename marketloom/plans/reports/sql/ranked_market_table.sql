-- Dense ranks within the quarter.
-- uses: opportunity_mart
SELECT state_fips, state_abbr, county_fips, qcew_industry_code, year, quarter, sector_name, qtrly_estabs,
    COLUMNS('(growth|underserved|opportunity)_score$'), opportunity_tier,
    dense_rank() OVER (PARTITION BY period_id ORDER BY final_opportunity_score DESC)::INT AS opportunity_rank,
    dense_rank() OVER (PARTITION BY period_id, state_fips, qcew_industry_code
        ORDER BY final_opportunity_score DESC)::INT
        AS state_sector_rank
FROM opportunity_mart
