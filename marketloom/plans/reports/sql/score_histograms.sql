-- Thirty bins per score, in whole units of 1e-4.
-- uses: mart_score_values
WITH points AS (
    SELECT score_name AS metric, (value * 1e4)::HUGEINT AS units FROM mart_score_values
    UNION ALL
    SELECT 'lender_hhi_by_amount', (lender_hhi_by_amount * 1e4)::HUGEINT
    FROM lending_panel WHERE lender_hhi_by_amount IS NOT NULL
),
spans AS (
    SELECT metric, min(units) - if(min(units) = max(units), 5000, 0) AS low,
        ifnull(nullif(max(units) - min(units), 0), 10000) AS span
    FROM points GROUP BY ALL
),
binned AS (SELECT metric, least((units - low) * 30 // span + 1, 30) AS bin, units FROM points NATURAL JOIN spans)
SELECT metric, bin::INT AS bin_no, (30 * low + (bin - 1) * span) / 30e4 AS bin_low,
    (30 * low + bin * span) / 30e4 AS bin_high, count(units) AS row_count
FROM (SELECT *, unnest(range(1, 31)) AS bin FROM spans) NATURAL LEFT JOIN binned
GROUP BY ALL
