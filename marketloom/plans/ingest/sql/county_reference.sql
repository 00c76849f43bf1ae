-- Each county's name in the last edition that lists it.
-- uses: gazetteer_entries
SELECT DISTINCT ON (county_fips) county_fips, state_fips, state_abbr, name AS county_name, clean AS county_name_clean
FROM gazetteer_entries LEFT JOIN ref_state USING (state_fips)
ORDER BY parse_filename(file_name) DESC, name DESC
