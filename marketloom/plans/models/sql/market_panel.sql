-- The current row of each market-quarter.
-- uses: qcew_staged
SELECT state_fips, state_abbr, state_name, county_fips, qcew_industry_code, sector_code, sector_name,
    year, quarter, period_id, qtrly_estabs, avg_monthly_employment, total_qtrly_wages, avg_wkly_wage,
    oty_qtrly_estabs_pct_chg, oty_total_qtrly_wages_pct_chg, loaded_at, count(*) OVER same_key AS staged_rows
FROM qcew_staged
WHERE year IS NOT NULL AND qcew_industry_code IS NOT NULL
WINDOW same_key AS (PARTITION BY county_fips, qcew_industry_code, year, quarter)
QUALIFY 1 = row_number() OVER (same_key ORDER BY loaded_at DESC, qtrly_estabs DESC, avg_monthly_employment DESC,
    total_qtrly_wages DESC, avg_wkly_wage DESC, oty_qtrly_estabs_pct_chg DESC, oty_total_qtrly_wages_pct_chg DESC)
