-- The headline figures of the census.
-- uses: duplicate_grain_report
SELECT (SELECT count(*) FROM qcew_raw) AS raw_rows, count(*) AS staged_rows,
    (SELECT count(*) FROM duplicate_grain_report) AS duplicate_grain_keys,
    (SELECT count(*) - count(qtrly_estabs) FROM qcew_raw) AS raw_missing_establishments,
    arg_max(year || ' Q' || quarter, period_id) AS latest_period_label,
    count(DISTINCT qcew_industry_code) FILTER (period_id = (SELECT max(period_id) FROM qcew_staged))
        AS latest_period_industries,
    avg(if(abs(oty_qtrly_estabs_pct_chg) > 100, 1, 0)) AS extreme_growth_share
FROM qcew_staged
