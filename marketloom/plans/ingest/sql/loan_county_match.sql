-- How each spelling of a place matched.
-- uses: placed_export_rows
SELECT project_state, project_county_clean, state_fips, county_fips, match_kind, count(*) AS loans
FROM placed_export_rows GROUP BY ALL
