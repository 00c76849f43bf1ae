-- Later growth per market-quarter, and the split by time.
-- uses: market_panel
WITH ahead AS (
    SELECT county_fips, qcew_industry_code, year, quarter, period_id, qtrly_estabs,
        lead(qtrly_estabs) OVER series AS next_qtr_estabs, lead(qtrly_estabs, 4) OVER series AS next_4q_estabs
    FROM market_panel
    WINDOW series AS (PARTITION BY county_fips, qcew_industry_code ORDER BY period_id)
)
SELECT *, ROUNDED{100 * (next_qtr_estabs - qtrly_estabs); qtrly_estabs; 6} AS next_qtr_estabs_pct_chg,
    ROUNDED{100 * (next_4q_estabs - qtrly_estabs); qtrly_estabs; 6} AS next_4q_estabs_pct_chg,
    (next_qtr_estabs_pct_chg > 0)::INT AS positive_next_qtr_estabs_growth,
    if(dense_rank() OVER (ORDER BY period_id) <= floor(0.8 * count(DISTINCT period_id) OVER ()), 'train', 'test')
        AS split_name
FROM ahead
WHERE qtrly_estabs > 0 AND next_qtr_estabs IS NOT NULL
