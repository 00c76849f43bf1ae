-- The closest counties to each unmatched name, found by comparing it with all names of its state.
-- uses: placed_export_rows
WITH unmatched AS (
    SELECT state_fips, project_county_clean, count(*) AS loans,
        replace(regexp_replace(project_county_clean,
            '\b(CITY OF|COUNTY|PARISH|BOROUGH|CENSUS AREA|MUNICIPIO|MUNICIPALITY)\b', '', 'g'), ' ', '') AS typed_key
    FROM placed_export_rows
    WHERE match_kind = 'no_county' AND project_county_clean IS NOT NULL
    GROUP BY ALL
),
closest AS (
    SELECT state_fips, project_county_clean, county_fips, levenshtein(typed_key, base_key) AS distance
    FROM unmatched JOIN gazetteer_entries USING (state_fips)
    WHERE typed_key <> '' AND base_key <> '' AND distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY state_fips, project_county_clean)
)
SELECT state_fips, project_county_clean, loans, min(distance)::INT AS edit_distance,
    count(DISTINCT county_fips) AS candidate_counties,
    if(count(DISTINCT county_fips) = 1, min(county_fips), NULL) AS suggested_county_fips
FROM unmatched LEFT JOIN closest USING (state_fips, project_county_clean)
GROUP BY ALL
