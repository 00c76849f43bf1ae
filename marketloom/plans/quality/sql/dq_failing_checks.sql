-- The failed checks.
-- uses: dq_current_status
FROM dq_current_status WHERE status = 'FAIL'
