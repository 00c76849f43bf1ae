-- One row per market-quarter and explored metric.
-- uses: market_size_features, prototype_growth_metrics
SELECT qcew_industry_code, year, quarter, period_id, size, metric, value
FROM (
    SELECT *, qtrly_estabs AS size
    FROM market_panel
    NATURAL JOIN (SELECT * EXCLUDE (qtrly_estabs) FROM market_size_features)
    NATURAL JOIN prototype_growth_metrics
)
UNPIVOT INCLUDE NULLS (value FOR metric IN (
    qtrly_estabs, avg_monthly_employment, total_qtrly_wages, avg_wkly_wage, oty_qtrly_estabs_pct_chg,
    oty_total_qtrly_wages_pct_chg, employment_per_establishment, wages_per_establishment, wages_per_employee,
    estabs_qoq_pct_chg, estabs_yoy_pct_chg, employment_qoq_pct_chg, employment_yoy_pct_chg, wages_qoq_pct_chg,
    wages_yoy_pct_chg, estabs_growth_acceleration))
