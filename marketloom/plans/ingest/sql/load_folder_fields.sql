-- The data lines that a load takes, each field read in every type.
WITH lines AS (
    SELECT file_name[1:3] = 'sba' AS is_loan,
        [if(is_loan, trim(x, ' '), x) FOR x IN regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)]
            AS raw,
        [if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x) FOR x IN raw] AS fields
    FROM stage_lines
    WHERE line_no > 1 AND line <> '' AND regexp_full_match(file_name,
        '(qcew/.*qcew_county_industry_qtr_us_v1|sba/.*sba_7a_loans_us_v1).*\.csv(\.gz)?')
)
SELECT is_loan,
    [{
        text: if(x IN ('', 'NULL', 'null') OR x IN ('NaN', 'nan') AND NOT is_loan, NULL, x),
        whole: try_cast(round(try_cast(regexp_extract(x, '^ *([-+.0-9eE]+) *$', 1) AS DECIMAL(38, 10))) AS BIGINT),
        real: list_filter([try_cast(regexp_extract(x, '^ *([-+.0-9eE]+) *$', 1) AS DOUBLE)], lambda r: isfinite(r))[1],
        money: try_cast(regexp_extract(x, '^ *([-+.0-9eE]+) *$', 1) AS DECIMAL(18, 2)),
        day: try_strptime(if(len(trim(x)) = 10, trim(x), NULL), ['%Y-%m-%d', '%m/%d/%Y'])::DATE,
        moment: try_strptime(replace(trim(x)[1:19], 'T', ' '), '%Y-%m-%d %H:%M:%S')
    } FOR x IN fields] AS f
FROM lines
