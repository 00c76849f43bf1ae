-- Spearman correlations of each feature with each target.
-- uses: growth_predictors
WITH long AS (
    FROM (SELECT * EXCLUDE (positive_next_qtr_estabs_growth) FROM growth_predictors WHERE split_name IS NOT NULL)
    UNPIVOT INCLUDE NULLS (target FOR target_name IN (next_qtr_estabs_pct_chg, next_4q_estabs_pct_chg))
    UNPIVOT INCLUDE NULLS (feature FOR feature_name IN (COLUMNS('estabs|employment|wage|_v0')))
),
ranked AS (
    SELECT feature_name, target_name, feature + target IS NOT NULL AS complete,
        rank() OVER (pair ORDER BY feature) - rank() OVER (pair ORDER BY feature DESC) AS x,
        rank() OVER (pair ORDER BY target) - rank() OVER (pair ORDER BY target DESC) AS y
    FROM long
    WINDOW pair AS (PARTITION BY feature_name, target_name, feature + target IS NULL)
)
SELECT feature_name, target_name, count(*) FILTER (complete) AS pair_count,
    nullif(corr(x, y) FILTER (complete), 'nan') AS correlation
FROM ranked GROUP BY ALL
