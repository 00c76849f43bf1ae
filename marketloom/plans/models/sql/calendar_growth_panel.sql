-- Growth against the rows exactly one and four quarters earlier.
-- uses: growth_panel
WITH panel AS (
    SELECT *, county_fips || qcew_industry_code AS market, qtrly_estabs AS e,
        (100 * avg_monthly_employment)::BIGINT AS j, total_qtrly_wages AS w
    FROM growth_panel
)
SELECT now.county_fips, now.qcew_industry_code, now.year, now.quarter,
    now.period_id - lag(now.period_id) OVER (PARTITION BY now.market ORDER BY now.period_id) - 1
        AS missing_quarters_before,
    ROUNDED{100 * (now.e - q.e); q.e; 2} AS estabs_calendar_qoq_pct,
    ROUNDED{100 * (now.e - y.e); y.e; 2} AS estabs_calendar_yoy_pct,
    ROUNDED{100 * (now.j - q.j); q.j; 2} AS employment_calendar_qoq_pct,
    ROUNDED{100 * (now.j - y.j); y.j; 2} AS employment_calendar_yoy_pct,
    ROUNDED{100 * (now.w - q.w); q.w; 2} AS wages_calendar_qoq_pct,
    ROUNDED{100 * (now.w - y.w); y.w; 2} AS wages_calendar_yoy_pct
FROM panel now
LEFT JOIN panel q ON q.market = now.market AND q.period_id = now.period_id - 1
LEFT JOIN panel y ON y.market = now.market AND y.period_id = now.period_id - 4
