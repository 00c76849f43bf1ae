-- All checks in the order of review.
-- uses: dq_growth_checks, dq_lending_checks, dq_mart_checks
SELECT row_number() OVER (ORDER BY status, severity <> 'ERROR', severity DESC, check_group, check_name)::INT
    AS review_order, *
FROM (FROM dq_growth_checks UNION ALL FROM dq_lending_checks UNION ALL FROM dq_mart_checks)
