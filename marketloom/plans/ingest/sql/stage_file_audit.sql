-- Line counts and the verdict per file. Splitting at quotes leaves the unquoted parts at odd positions.
WITH lines AS (
    SELECT file_name, line_no <> 1 AND line <> '' AS is_data, string_split(line, '"') AS parts,
        len(string_split(array_to_string(parts[1:-1:2], ''), ',')) AS width,
        CASE WHEN file_name LIKE 'qcew/%' THEN 50 WHEN file_name LIKE 'sba/%' THEN 26 END AS expected_fields
    FROM stage_lines
),
files AS (
    SELECT file_name, expected_fields, count(*) FILTER (is_data) AS data_lines,
        count(*) FILTER (is_data AND width < expected_fields) AS short_lines,
        count(*) FILTER (is_data AND width > expected_fields) AS long_lines,
        count(*) FILTER (is_data AND len(parts) % 2 = 0) AS unbalanced_lines
    FROM lines GROUP BY ALL
)
SELECT *,
    CASE WHEN NOT regexp_full_match(file_name,
            '(qcew/.*qcew_county_industry_qtr_us_v1|sba/.*sba_7a_loans_us_v1).*\.csv(\.gz)?') THEN 'ignored'
        WHEN unbalanced_lines > 0 OR expected_fields = 26 AND short_lines + long_lines > 0 THEN 'aborts'
        ELSE 'loads' END AS verdict
FROM files
