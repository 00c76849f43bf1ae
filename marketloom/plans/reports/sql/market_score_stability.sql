-- High quarters, the longest run of them and the score's swing per market.
-- uses: opportunity_mart
WITH runs AS (
    SELECT county_fips, qcew_industry_code, final_opportunity_score AS score, score >= 70 AS high,
        period_id - row_number() OVER (PARTITION BY county_fips, qcew_industry_code, high ORDER BY period_id) AS run
    FROM opportunity_mart
)
SELECT county_fips, qcew_industry_code, count(*) AS quarters, count(*) FILTER (high) AS high_quarters,
    max(if(high, run_length, 0)) AS longest_high_streak, avg(score) AS avg_final_score,
    stddev_samp(score) AS std_final_score
FROM (SELECT *, count(*) OVER (PARTITION BY county_fips, qcew_industry_code, high, run) AS run_length FROM runs)
GROUP BY ALL
