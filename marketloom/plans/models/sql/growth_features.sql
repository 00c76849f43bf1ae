-- The nine features that the growth scores rank.
-- uses: growth_panel
WITH history AS (
    SELECT *,
        list((100 * estabs_qoq_pct_chg)::BIGINT) OVER recent AS q,
        list((100 * estabs_4q_avg)::BIGINT) OVER recent AS e,
        list((100 * employment_4q_avg)::BIGINT) OVER recent AS j
    FROM growth_panel
    WINDOW recent AS (PARTITION BY county_fips, qcew_industry_code ORDER BY period_id ROWS 3 PRECEDING)
)
SELECT county_fips, qcew_industry_code, year, quarter, period_id,
    round(oty_qtrly_estabs_pct_chg, 6) AS estabs_yoy, estabs_qoq_pct_chg AS estabs_qoq,
    employment_qoq_pct_chg AS employment_qoq, round(oty_total_qtrly_wages_pct_chg, 6) AS wages_yoy,
    qtrly_estabs::DOUBLE AS establishment_scale,
    ROUNDED{100 * (e[-1] - e[-2]); e[-2]; 6} AS estabs_4q_trend,
    (q[-1] - q[-2]) / 100 AS estabs_acceleration,
    ROUNDED{100 * (j[-1] - j[-2]); j[-2]; 6} AS employment_4q_trend,
    0 - round(sqrt((list_count(q) * list_sum([x::HUGEINT * x FOR x IN q]) - list_sum(q) * list_sum(q))
        / nullif(list_count(q) * (list_count(q) - 1), 0)) / 100, 6) AS estabs_stability
FROM history
