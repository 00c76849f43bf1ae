-- Published minus computed yearly growth.
-- uses: prototype_growth_metrics
SELECT count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, median(x) AS p50,
    quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max_value
FROM (SELECT oty_qtrly_estabs_pct_chg - estabs_yoy_pct_chg AS x FROM market_panel NATURAL JOIN prototype_growth_metrics)
