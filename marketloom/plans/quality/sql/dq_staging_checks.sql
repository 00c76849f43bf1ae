-- The checks on a census load.
-- uses: eda_findings
WITH checks(check_name, severity, passes, observed_value, expected_value) AS (
    SELECT 'qcew_stg_duplicate_grain', 'ERROR', duplicate_grain_keys = 0, duplicate_grain_keys::VARCHAR, '0'
    FROM eda_findings
    UNION ALL
    SELECT 'qcew_raw_missing_establishments', 'ERROR', raw_missing_establishments = 0,
        raw_missing_establishments::VARCHAR, '0'
    FROM eda_findings
    UNION ALL
    SELECT 'qcew_latest_period_industry_coverage', 'WARN', latest_period_industries >= 6,
        latest_period_industries::VARCHAR, '>= 6'
    FROM eda_findings
    UNION ALL
    SELECT 'qcew_extreme_growth_share', 'WARN', round(extreme_growth_share, 6) <= 0.01,
        extreme_growth_share::DECIMAL(7, 6)::VARCHAR, '<= 0.01'
    FROM eda_findings
)
SELECT 'STAGING' AS check_group, check_name, severity, if(passes, 'PASS', 'FAIL') AS status, COLUMNS('_value$')
FROM checks
