-- The export rows with their state and county codes.
-- uses: loan_export_rows, county_lookup
WITH placed AS (
    SELECT * REPLACE (
        nullif(upper(trim(borrower_state, E' \t')), '') AS borrower_state,
        upper(coalesce(nullif(trim(project_state, E' \t'), ''), nullif(trim(borrower_state, E' \t'), '')))
            AS project_state,
        if(trim(project_county, E' \t') <> '', project_county, borrower_county) AS project_county)
    FROM loan_export_rows
),
keyed AS (
    SELECT *,
        nullif(array_to_string(regexp_extract_all(upper(project_county), '[A-Z0-9]+'), ' '), '')
            AS project_county_clean,
        (SELECT min(state_fips) FROM ref_state
            WHERE array_to_string(regexp_extract_all(project_state, '[A-Z0-9]+'), ' ')
                IN (upper(state_abbr), upper(state_name))) AS state_fips
    FROM placed
)
SELECT keyed.*, coalesce(e.county_fips, b.county_fips) AS county_fips,
    coalesce(e.key_kind, b.key_kind, if(keyed.state_fips IS NULL, 'no_state', 'no_county')) AS match_kind
FROM keyed
LEFT JOIN county_lookup e ON e.key_kind = 'exact' AND e.state_fips = keyed.state_fips
    AND e.match_key = replace(project_county_clean, ' ', '')
LEFT JOIN county_lookup b ON b.key_kind = 'base' AND b.state_fips = keyed.state_fips
    AND b.match_key = replace(regexp_replace(project_county_clean,
        '\b(CITY OF|COUNTY|PARISH|BOROUGH|CENSUS AREA|MUNICIPIO|MUNICIPALITY)\b', '', 'g'), ' ', '')
