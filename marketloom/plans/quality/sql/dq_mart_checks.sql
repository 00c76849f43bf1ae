-- The checks on the mart.
-- uses: latest_mart
WITH m AS (FROM opportunity_mart),
checks(name, severity, expected, observed) AS (
    VALUES ('mart_row_count_positive', 'ERROR', '> 0', (SELECT count(*) FROM m)),
    ('mart_preserves_qcew_base_rows', 'ERROR',
        (SELECT 'equals INT.INT_QCEW_GROWTH_SCORES row count: ' || count(*) FROM growth_scores),
        (SELECT count(*) FROM m)),
    ('mart_key_fields_not_null', 'ERROR', '0', (SELECT count(*) FROM m WHERE scoring_version || state_fips || state_abbr
        || state_name || county_fips || qcew_industry_code || year || quarter || period_id IS NULL)),
    ('mart_unique_scored_key', 'ERROR', '0',
        (SELECT count(*) FROM (SELECT 1 FROM m GROUP BY county_fips, qcew_industry_code,
            period_id HAVING count(*) > 1))),
    ('scores_between_0_and_100', 'ERROR', '0',
        (SELECT count(*) FROM m WHERE least(*COLUMNS('_score$')) < 0 OR greatest(*COLUMNS('_score$')) > 100)),
    ('tier_valid_values', 'ERROR', '0',
        (SELECT count(*) FROM m WHERE opportunity_tier NOT IN (SELECT opportunity_tier FROM opportunity_tiers))),
    ('mart_non_negative_market_values', 'ERROR', '0',
        (SELECT count(*) FROM (SELECT unnest([qtrly_estabs, sba_loan_count,
        sba_gross_approval_amount, sba_loans_per_100_establishments, sba_dollars_per_establishment]) AS x FROM m)
        WHERE x < 0)),
    ('recommendation_present', 'WARN', '0', (SELECT count(*) FROM m WHERE ifnull(trim(recommendation), '') = '')),
    ('mart_latest_period_state_coverage', 'WARN', '>= 50', (SELECT count(DISTINCT state_fips) FROM latest_mart)),
    ('mart_latest_period_county_coverage', 'WARN', '>= 2500', (SELECT count(DISTINCT county_fips) FROM latest_mart)),
    ('mart_preserves_no_sba_markets', 'INFO', '> 0', (SELECT count(*) FROM m WHERE sba_loan_count = 0))
)
SELECT 'MART' AS check_group, 'opportunity_' || name AS check_name, severity,
    if(CASE expected[1:2] WHEN '> ' THEN observed > bound WHEN '>=' THEN observed >= bound ELSE observed = bound END,
        'PASS', 'FAIL') AS status,
    observed::VARCHAR AS observed_value, expected AS expected_value
FROM (SELECT *, regexp_extract(expected, '\d+$')::BIGINT AS bound FROM checks)
