-- The checks on the scored census panel.
-- uses: growth_scores
WITH m AS (FROM growth_scores NATURAL JOIN market_panel),
latest AS (FROM m WHERE period_id = (SELECT max(period_id) FROM m)),
checks(name, severity, expected, observed) AS (
    VALUES ('growth_scores_row_count_positive', 'ERROR', '> 0', (SELECT count(*) FROM m)),
    ('key_fields_not_null', 'ERROR', '0', (SELECT count(*) FROM m WHERE state_fips || state_abbr || state_name
        || county_fips || qcew_industry_code || year || quarter || period_id IS NULL)),
    ('unique_county_industry_quarter_key', 'ERROR', '0', (SELECT count(*) FROM m WHERE staged_rows > 1)),
    ('establishments_non_negative', 'ERROR', '0', (SELECT count(*) FROM m WHERE qtrly_estabs < 0)),
    ('growth_scores_between_0_and_100', 'ERROR', '0',
        (SELECT count(*) FROM m WHERE abs(ongoing_growth_score - 50) > 50 OR abs(expected_growth_score - 50) > 50)),
    ('employment_non_negative', 'WARN', '0', (SELECT count(*) FROM m WHERE avg_monthly_employment < 0)),
    ('wages_non_negative', 'WARN', '0', (SELECT count(*) FROM m WHERE total_qtrly_wages < 0)),
    ('latest_period_state_coverage', 'WARN', '>= 50', (SELECT count(DISTINCT state_fips) FROM latest)),
    ('latest_period_county_coverage', 'WARN', '>= 2500', (SELECT count(DISTINCT county_fips) FROM latest)),
    ('latest_period_target_sector_coverage', 'WARN', '>= 6', (SELECT count(DISTINCT qcew_industry_code) FROM latest))
)
SELECT 'QCEW' AS check_group, 'qcew_' || name AS check_name, severity,
    if(CASE expected WHEN '0' THEN observed = 0 WHEN '> 0' THEN observed > 0 ELSE observed >= expected[4:]::INT END,
        'PASS', 'FAIL') AS status,
    observed::VARCHAR AS observed_value, expected AS expected_value
FROM checks
