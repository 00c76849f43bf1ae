-- Rows and growth that remain above each minimum size.
-- uses: prototype_growth_metrics
SELECT min_estabs, count(county_fips) AS row_count,
    count(county_fips) / nullif((SELECT count(*) FROM market_panel), 0) AS row_share,
    median(estabs_yoy_pct_chg) AS median_estabs_yoy_pct_chg,
    quantile_cont(abs(estabs_yoy_pct_chg), 0.95) AS p95_abs_estabs_yoy_pct_chg,
    count(*) FILTER (abs(oty_qtrly_estabs_pct_chg) > 100) / nullif(count(county_fips), 0) AS extreme_source_yoy_share
FROM (VALUES (1), (5), (10), (25)) thresholds(min_estabs)
LEFT JOIN (FROM market_panel NATURAL JOIN prototype_growth_metrics) ON qtrly_estabs >= min_estabs
GROUP BY min_estabs
