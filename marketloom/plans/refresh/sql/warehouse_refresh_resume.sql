-- The rows that each step of the two runs stores.
-- uses: dq_current_status
SELECT if(layer IN ('marts', 'dq'), 2, 1) AS run_no, layer, object_name, 'SUCCESS' AS status, rows_processed
FROM (
    VALUES ('admin', 'ref_state', (SELECT count(DISTINCT state_fips) FROM ref_state)),
        ('admin', 'ref_sector', (SELECT count(DISTINCT qcew_industry_code) FROM ref_sector)),
        ('raw', 'qcew_raw', (SELECT count(*) FROM qcew_raw)),
        ('raw', 'loans_raw', (SELECT count(*) FROM loans_raw)),
        ('staging', 'qcew_staged', (SELECT count(*) FROM qcew_staged)),
        ('staging', 'loans_staged', (SELECT count(*) FROM loans_staged)),
        ('intermediate', 'growth_panel', (SELECT count(*) FROM growth_panel)),
        ('intermediate', 'growth_scores', (SELECT count(*) FROM growth_scores)),
        ('intermediate', 'lending_panel', (SELECT count(*) FROM lending_panel)),
        ('marts', 'opportunity_mart', (SELECT count(*) FROM opportunity_mart)),
        ('dq', 'dq_current_status', (SELECT count(*) FROM dq_current_status))
) steps(layer, object_name, rows_processed)
