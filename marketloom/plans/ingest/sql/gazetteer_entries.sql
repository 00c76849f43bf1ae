-- Each county entry with its point and its two match keys.
WITH named AS (
    SELECT file_name, [upper(trim(x)) FOR x IN string_split_regex(header, '[\t|]')] AS names,
        [trim(x) FOR x IN string_split_regex(line, '[\t|]')] AS fields,
        fields[list_position(names, 'GEOID')] AS geoid, fields[list_position(names, 'NAME')] AS name
    FROM gazetteer_lines
)
SELECT file_name, name, repeat('0', 5 - len(geoid)) || geoid AS county_fips, county_fips[1:2] AS state_fips,
    try_cast(fields[list_position(names, 'INTPTLAT')] AS DOUBLE) AS latitude,
    try_cast(fields[list_position(names, 'INTPTLONG')] AS DOUBLE) AS longitude,
    array_to_string(regexp_extract_all(upper(name), '[A-Z0-9]+'), ' ') AS clean,
    replace(clean, ' ', '') AS exact_key,
    replace(regexp_replace(clean, '\b(CITY OF|COUNTY|PARISH|BOROUGH|CENSUS AREA|MUNICIPIO|MUNICIPALITY)\b', '', 'g'),
        ' ', '') AS base_key
FROM named
WHERE geoid <> '' AND name <> ''
