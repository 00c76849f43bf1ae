-- The growth panel over the census and its revisions.
-- uses: qcew_raw = revised_census, growth_panel
SELECT * EXCLUDE (state_fips, state_abbr, state_name, sector_code, sector_name) FROM growth_panel
