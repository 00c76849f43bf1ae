-- The lending panel over all loans.
-- uses: lending_panel
SELECT * EXCLUDE (model_version, state_fips, state_abbr, state_name, sector_code, sector_name, period_id)
FROM lending_panel
