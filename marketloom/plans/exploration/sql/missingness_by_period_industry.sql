-- Missing and zero measures per quarter and industry.
SELECT year, qtr AS quarter, industry_code, count(*) AS row_count,
    count(*) - count(qtrly_estabs) AS missing_estabs, count(*) FILTER (qtrly_estabs = 0) AS zero_estabs,
    count(*) - count(COLUMNS('^month(.)_emplvl$')) AS "missing_m\1_emp",
    count(*) - count(total_qtrly_wages) AS missing_wages, count(*) - count(avg_wkly_wage) AS missing_avg_wage,
    count(*) - count(nullif(oty_qtrly_estabs_pct_chg, 'nan')) AS missing_estabs_yoy_pct,
    count(*) - count(nullif(oty_total_qtrly_wages_pct_chg, 'nan')) AS missing_wages_yoy_pct
FROM qcew_raw GROUP BY ALL
