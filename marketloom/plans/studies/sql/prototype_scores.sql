-- Mean-tie ranks of the clamped metrics, and the three scores as exact fractions.
-- uses: prototype_growth_metrics
WITH long AS (
    SELECT county_fips, qcew_industry_code, period_id, metric, (value * 1e6)::HUGEINT * 100 AS units
    FROM prototype_growth_metrics
    UNPIVOT (value FOR metric IN (estabs_yoy_pct_chg AS 'a', employment_yoy_pct_chg AS 'b', wages_yoy_pct_chg AS 'c',
        estabs_qoq_pct_chg AS 'd', employment_qoq_pct_chg AS 'e', wages_qoq_pct_chg AS 'f',
        estabs_growth_acceleration AS 'g'))
),
sorted AS (
    SELECT period_id, qcew_industry_code, metric, list(units ORDER BY units) AS v, count(*) - 1 AS last
    FROM long GROUP BY ALL
),
cuts AS (
    SELECT * EXCLUDE (v),
        [(v[last * p // 100 + 1] * (100 - last * p % 100) + v[(last * p + 99) // 100 + 1] * (last * p % 100)) // 100
            FOR p IN [1, 99]] AS cut
    FROM sorted
),
clamped AS (SELECT *, list_sort([cut[1], units, cut[2]])[2] AS held FROM long NATURAL JOIN cuts),
-- A rank is the fraction r / n.
ranks AS (
    FROM (
        SELECT county_fips, qcew_industry_code, period_id, metric,
            {r: 50 * (rank() OVER (peers ORDER BY held) + last + 2 - rank() OVER (peers ORDER BY held DESC))::HUGEINT,
                n: (last + 1)::HUGEINT} AS fraction
        FROM clamped
        WINDOW peers AS (PARTITION BY period_id, qcew_industry_code, metric)
    )
    PIVOT (first(fraction) FOR metric IN ('a', 'b', 'c', 'd', 'e', 'f', 'g'))
)
SELECT county_fips, qcew_industry_code, year, quarter, period_id,
    a.r / a.n AS estabs_yoy_rank, b.r / b.n AS employment_yoy_rank, c.r / c.n AS wages_yoy_rank,
    d.r / d.n AS estabs_qoq_rank, e.r / e.n AS employment_qoq_rank, f.r / f.n AS wages_qoq_rank,
    g.r / g.n AS estabs_acceleration_rank,
    ROUNDED{50 * a.r * b.n * c.n + 25 * a.n * (b.r * c.n + c.r * b.n); 100 * a.n * b.n * c.n; 6}
        AS ongoing_growth_score_yoy_v0,
    ROUNDED{(35 * a.r * b.n * c.n + 20 * a.n * (b.r * c.n + c.r * b.n)) * d.n * e.n
        + (15 * d.r * e.n + 10 * e.r * d.n) * a.n * b.n * c.n; 100 * a.n * b.n * c.n * d.n * e.n; 6}
        AS ongoing_growth_score_qoq_yoy_v0,
    ROUNDED{(40 * a.r * g.n + 25 * g.r * a.n) * b.n * c.n + (20 * b.r * c.n + 15 * c.r * b.n) * a.n * g.n;
        100 * a.n * b.n * c.n * g.n; 6} AS expected_growth_score_proxy_v0
FROM prototype_growth_metrics NATURAL LEFT JOIN ranks
