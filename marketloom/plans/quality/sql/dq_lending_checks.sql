-- The checks on the lending panel.
-- uses: lending_panel
WITH m AS (FROM lending_panel),
cells AS (
    UNPIVOT (SELECT COLUMNS('^(sba_|active_|lender_hhi|top_lender_share).*')::DOUBLE AS "\0" FROM m) ON COLUMNS(*)
),
checks(name, severity, expected, observed) AS (
    VALUES ('lending_intermediate_row_count_positive', 'ERROR', '> 0', (SELECT count(*) FROM m)),
    ('loan_count_positive_total', 'ERROR', '> 0', (SELECT sum(sba_loan_count)::BIGINT FROM m)),
    ('gross_approval_amount_positive_total', 'ERROR', '> 0', (SELECT sum(sba_gross_approval_amount) FROM m)),
    ('key_fields_not_null', 'ERROR', '0', (SELECT count(*) FROM m WHERE state_fips || state_abbr || state_name
        || county_fips || qcew_industry_code || year || quarter || period_id IS NULL)),
    ('unique_county_industry_quarter_key', 'ERROR', '0',
        (SELECT count(*) FROM (SELECT 1 FROM m GROUP BY county_fips, qcew_industry_code,
            period_id HAVING count(*) > 1))),
    ('amounts_non_negative', 'ERROR', '0', (SELECT count(*) FROM cells
        WHERE name LIKE '%approval_amount' AND value < 0)),
    ('counts_non_negative', 'ERROR', '0', (SELECT count(*) FROM cells
        WHERE name IN ('sba_loan_count', 'active_lender_count', 'sba_jobs_supported') AND value < 0)),
    ('lender_hhi_between_0_and_1', 'ERROR', '0',
        (SELECT count(*) FROM cells WHERE name LIKE '%hhi%' AND (value < 0 OR value > 1))),
    ('top_lender_shares_between_0_and_1', 'ERROR', '0',
        (SELECT count(*) FROM cells WHERE name LIKE '%share%' AND (value < 0 OR value > 1))),
    ('state_coverage_national', 'WARN', '>= 50', (SELECT count(DISTINCT state_fips) FROM m)),
    ('target_sector_coverage', 'WARN', '>= 6', (SELECT count(DISTINCT qcew_industry_code) FROM m))
)
SELECT 'SBA' AS check_group, 'sba_' || name AS check_name, severity,
    if(CASE expected WHEN '0' THEN observed = 0 WHEN '> 0' THEN observed > 0 ELSE observed >= expected[4:]::INT END,
        'PASS', 'FAIL') AS status,
    if(name LIKE 'gross%', observed::VARCHAR, observed::BIGINT::VARCHAR) AS observed_value, expected AS expected_value
FROM checks
