-- Spearman correlations of the candidate scores.
-- uses: prototype_scores
WITH long AS (
    SELECT county_fips, qcew_industry_code, period_id, name, value FROM prototype_scores
    UNPIVOT INCLUDE NULLS (value FOR name IN
        (ongoing_growth_score_yoy_v0, ongoing_growth_score_qoq_yoy_v0, expected_growth_score_proxy_v0))
),
ranked AS (
    SELECT a.name AS score_a, b.name AS score_b, a.value + b.value IS NOT NULL AS complete,
        rank() OVER (pair ORDER BY a.value) - rank() OVER (pair ORDER BY a.value DESC) AS x,
        rank() OVER (pair ORDER BY b.value) - rank() OVER (pair ORDER BY b.value DESC) AS y
    FROM long a JOIN long b USING (county_fips, qcew_industry_code, period_id)
    WINDOW pair AS (PARTITION BY a.name, b.name, a.value + b.value IS NULL)
)
SELECT score_a, score_b, count(*) FILTER (complete) AS pair_count,
    nullif(corr(x, y) FILTER (complete), 'nan') AS correlation
FROM ranked GROUP BY ALL
