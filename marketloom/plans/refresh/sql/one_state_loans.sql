-- The prepared loans of state BA.
-- uses: prepared_loans
FROM prepared_loans WHERE project_state = 'BA'
