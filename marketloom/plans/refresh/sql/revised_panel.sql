-- The market panel built from scratch over the revised census.
-- uses: qcew_raw = revised_census, market_panel
FROM market_panel
