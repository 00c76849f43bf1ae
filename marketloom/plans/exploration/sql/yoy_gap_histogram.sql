-- Eighty bins of published minus computed yearly growth, in whole units of 1e-6.
-- uses: prototype_growth_metrics
WITH points AS (
    SELECT ((oty_qtrly_estabs_pct_chg - estabs_yoy_pct_chg) * 1e6)::HUGEINT AS units
    FROM market_panel NATURAL JOIN prototype_growth_metrics WHERE units IS NOT NULL
),
spans AS (
    SELECT list(units) AS gaps, min(units) - if(min(units) = max(units), 500000, 0) AS low,
        ifnull(nullif(max(units) - min(units), 0), 1000000) AS span
    FROM points HAVING count(*) > 0
)
SELECT bin::INT AS bin_no, (80 * low + (bin - 1) * span) / 80e6 AS bin_low, (80 * low + bin * span) / 80e6 AS bin_high,
    len([1 FOR gap IN gaps IF least((gap - low) * 80 // span + 1, 80) = bin]) AS row_count
FROM (SELECT *, unnest(range(1, 81)) AS bin FROM spans)
