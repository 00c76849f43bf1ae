-- The mart built from scratch over the revised census and all loans.
-- uses: qcew_raw = revised_census, opportunity_mart
FROM opportunity_mart
