-- The mart over the prepared source files.
-- uses: qcew_raw = prepared_census, loans_raw = prepared_loans, opportunity_mart
FROM opportunity_mart
