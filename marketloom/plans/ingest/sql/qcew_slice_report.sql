-- What each selected slice contributes.
-- uses: qcew_slice_prepare
SELECT source_file_name, count(area_fips) AS kept_rows, count(DISTINCT area_fips[1:2]) AS states,
    count(DISTINCT area_fips) AS counties
FROM (SELECT DISTINCT file_name AS source_file_name FROM qcew_slice_lines) NATURAL LEFT JOIN qcew_slice_prepare
WHERE regexp_matches(source_file_name, 'qcew_202[345]_q[1-4]_industry_(23|52|54|56|62|72)\.csv$')
GROUP BY ALL
