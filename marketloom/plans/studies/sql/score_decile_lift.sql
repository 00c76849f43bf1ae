-- Next quarter's growth per decile of the lead score, with edges in whole units of 1e-7.
-- uses: prototype_scores, future_growth_targets
WITH scored AS (
    SELECT ongoing_growth_score_yoy_v0 AS score, (score * 1e6)::BIGINT * 10 AS units, next_qtr_estabs_pct_chg AS growth
    FROM future_growth_targets NATURAL JOIN prototype_scores
    WHERE score IS NOT NULL
),
edges AS (
    SELECT DISTINCT (v[last * d // 10 + 1] * (10 - last * d % 10) + v[(last * d + 9) // 10 + 1] * (last * d % 10)) // 10
        AS edge
    FROM (SELECT *, unnest(range(11)) AS d FROM (SELECT list(units ORDER BY units) AS v, count(*) - 1 AS last
        FROM scored))
)
SELECT score_decile, count(*) AS row_count, avg(score) AS avg_score, median(growth) AS median_next_qtr_growth,
    avg(growth) AS mean_next_qtr_growth, avg((growth > 0)::INT) AS positive_growth_rate
FROM (SELECT *, (SELECT greatest(count(*), 1)::INT FROM edges WHERE edge < units) AS score_decile FROM scored)
GROUP BY ALL
