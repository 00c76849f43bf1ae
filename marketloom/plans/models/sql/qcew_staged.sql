-- Private-sector county rows of the census with their state and sector.
WITH county_rows AS (
    SELECT * REPLACE (trim(agglvl_code, ' ') AS agglvl_code),
        trim(area_fips, ' ') AS county_fips,
        trim(area_fips, ' ')[1:2] AS state_fips,
        replace(trim(industry_code, ' '), '-', '_') AS qcew_industry_code,
        list_sum([month1_emplvl, month2_emplvl, month3_emplvl, 0]) AS employee_months
    FROM qcew_raw
    WHERE own_code = '5' AND size_code = '0' AND qtr IN (1, 2, 3, 4)
)
SELECT source_file_name, source_url, loaded_at, county_fips, state_fips, state_abbr, state_name, own_code,
    qcew_industry_code, agglvl_code, size_code, year, qtr AS quarter, 4 * year + qtr AS period_id,
    area_title, industry_title, sector_code, sector_name, is_core_target,
    qtrly_estabs, month1_emplvl, month2_emplvl, month3_emplvl,
    ROUNDED{employee_months; 3; 2} AS avg_monthly_employment,
    total_qtrly_wages, taxable_qtrly_wages, qtrly_contributions, avg_wkly_wage,
    list_filter([COLUMNS('^oty_(qtrly_estabs|month._emplvl|total_qtrly_wages|avg_wkly_wage)_.*')],
        lambda change: isfinite(change::DOUBLE))[1] AS "\0"
FROM county_rows
LEFT JOIN (SELECT DISTINCT * FROM ref_state) USING (state_fips)
LEFT JOIN (SELECT DISTINCT * FROM ref_sector) USING (qcew_industry_code)
WHERE regexp_full_match(county_fips, '[0-9]{5}') AND county_fips NOT LIKE '%000'
