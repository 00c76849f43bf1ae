-- The thirty commonest values of each code column.
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code_value)::INT AS list_position,
    code_value, count(*) AS row_count
FROM qcew_raw UNPIVOT INCLUDE NULLS (code_value FOR column_name IN (own_code, size_code, agglvl_code, industry_code))
GROUP BY column_name, code_value
QUALIFY list_position <= 30
