-- The prepared loans as the raw loan table.
-- uses: loan_source_prepare
SELECT *, TIMESTAMP '2000-01-01' AS loaded_at FROM loan_source_prepare
