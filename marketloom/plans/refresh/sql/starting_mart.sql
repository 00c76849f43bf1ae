-- The mart before revisions and late loans.
-- uses: loans_raw = early_loans, opportunity_mart
FROM opportunity_mart
