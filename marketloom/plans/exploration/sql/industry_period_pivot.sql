-- Five measures per industry and year, by quarter.
-- uses: market_panel
WITH cells AS (
    SELECT qcew_industry_code, year, 'q' || quarter AS quarter, count(DISTINCT county_fips)::DOUBLE AS counties,
        sum(qtrly_estabs)::DOUBLE AS establishments, fsum(avg_monthly_employment) AS employment,
        sum(total_qtrly_wages)::DOUBLE AS wages, median(oty_qtrly_estabs_pct_chg) AS median_estabs_yoy
    FROM market_panel GROUP BY ALL
)
FROM cells
UNPIVOT INCLUDE NULLS (value FOR measure IN (counties, establishments, employment, wages, median_estabs_yoy))
PIVOT (first(value) FOR quarter IN ('q1', 'q2', 'q3', 'q4'))
