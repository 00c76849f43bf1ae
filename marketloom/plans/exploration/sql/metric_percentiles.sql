-- Percentiles of each metric over the whole panel.
-- uses: panel_metric_values
SELECT metric, count(value) AS value_count,
    quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.10) AS p10,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.50) AS p50, quantile_cont(value, 0.75) AS p75,
    quantile_cont(value, 0.90) AS p90, quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99
FROM panel_metric_values GROUP BY ALL
