-- The distinct states and sectors.
SELECT 'state' AS reference_table, state_fips AS ref_key, state_abbr AS ref_code, state_name AS ref_name,
    NULL::BOOLEAN AS is_core_target
FROM ref_state
UNION
SELECT 'sector', qcew_industry_code, sector_code, sector_name, is_core_target FROM ref_sector
