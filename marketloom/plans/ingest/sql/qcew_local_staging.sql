-- County rows straight from the prepared files.
-- uses: qcew_raw_load
SELECT repeat('0', 5 - len(trim(area_fips, E' \t'))) || trim(area_fips, E' \t') AS county_fips,
    county_fips[1:2] AS state_fips, trim(industry_code, E' \t') AS qcew_industry_code, year, qtr AS quarter,
    4 * year + qtr AS period_id, year || ' Q' || qtr AS period_label, qtrly_estabs,
    list_avg([month1_emplvl, month2_emplvl, month3_emplvl]) AS avg_monthly_employment, total_qtrly_wages, avg_wkly_wage
FROM qcew_raw_load
WHERE trim(own_code, E' \t') = '5' AND trim(size_code, E' \t') = '0'
    AND regexp_full_match(county_fips, '[0-9]{5}') AND county_fips NOT LIKE '%000'
