-- Equal-width bins, each counting the values from its lower edge up to its upper one.
-- uses: panel_metric_values
WITH points AS (
    SELECT metric, 'raw' AS axis_scale, 0 AS min_estabs, 60 AS bins, value
    FROM panel_metric_values WHERE NOT regexp_matches(metric, 'chg|acceleration')
    UNION ALL
    SELECT metric, 'log10', 0, 60, log10(value)
    FROM panel_metric_values WHERE NOT regexp_matches(metric, 'chg|acceleration') AND value > 0
    UNION ALL
    SELECT metric, 'raw', unnest([least FOR least IN [0, 1, 5, 10, 25] IF least = 0 OR size >= least]), 80, value
    FROM panel_metric_values WHERE metric LIKE 'oty%'
),
spans AS (
    SELECT metric, axis_scale, min_estabs, bins, list(value) AS points, if(min(value) = max(value), 0.5, 0) AS margin,
        min(value) - margin AS low, (max(value) - min(value) + 2 * margin) / bins AS width
    FROM points WHERE value IS NOT NULL GROUP BY metric, axis_scale, min_estabs, bins
)
SELECT metric, axis_scale, min_estabs, bin::INT AS bin_no, low + (bin - 1) * width AS bin_low,
    low + bin * width AS bin_high,
    len([1 FOR x IN points IF (x - low) / width + 1e-12 >= bin - 1 AND ((x - low) / width + 1e-12 < bin OR bin = bins)])
        AS row_count
FROM (SELECT *, unnest(range(1, bins + 1)) AS bin FROM spans)
