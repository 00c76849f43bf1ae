-- Checks per model, severity and status.
-- uses: dq_current_status
SELECT check_group, severity, status, count(*) AS checks FROM dq_current_status GROUP BY ALL
