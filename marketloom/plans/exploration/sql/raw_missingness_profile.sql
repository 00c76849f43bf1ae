-- Nulls and zeros per critical column.
WITH wanted AS (
    SELECT unnest(['source_file_name', 'source_url', 'loaded_at', 'area_fips', 'own_code', 'industry_code',
        'agglvl_code', 'size_code']) AS column_name, false AS is_number
    UNION ALL
    SELECT unnest(['year', 'qtr', 'qtrly_estabs', 'month1_emplvl', 'month2_emplvl', 'month3_emplvl',
        'total_qtrly_wages', 'avg_wkly_wage', 'oty_qtrly_estabs_chg', 'oty_qtrly_estabs_pct_chg',
        'oty_total_qtrly_wages_chg', 'oty_total_qtrly_wages_pct_chg']), true
),
cells AS (
    UNPIVOT (SELECT COLUMNS('.*')::VARCHAR AS "\0" FROM qcew_raw) ON COLUMNS(*) INTO NAME column_name VALUE text
),
counts AS (
    SELECT column_name, is_number, (SELECT count(*) FROM qcew_raw) AS all_rows,
        count(text) FILTER (NOT (is_number AND text LIKE '%nan')) AS present,
        count(*) FILTER (regexp_full_match(text, '-?\d+(\.\d+)?')) AS numbers,
        count(*) FILTER (regexp_full_match(trim(text, ' '), '-?\d+(\.\d+)?') AND try_cast(text AS DOUBLE) = 0) AS zeros
    FROM wanted LEFT JOIN cells USING (column_name) GROUP BY column_name, is_number
)
SELECT column_name, true AS column_exists, all_rows - present AS missing_count,
    missing_count / nullif(all_rows, 0) AS missing_pct,
    if(is_number OR numbers > 0.8 * all_rows, zeros, NULL) AS zero_count
FROM counts
