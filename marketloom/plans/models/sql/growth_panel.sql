-- Quarterly changes, trailing means and the growth signal.
-- uses: market_panel
WITH history AS (
    SELECT * EXCLUDE (loaded_at, staged_rows),
        list(qtrly_estabs) OVER recent AS e,
        list((100 * avg_monthly_employment)::BIGINT) OVER recent AS j,
        list(total_qtrly_wages) OVER recent AS w
    FROM market_panel
    WHERE sector_code IS NOT NULL
    WINDOW recent AS (PARTITION BY county_fips, qcew_industry_code ORDER BY period_id ROWS 3 PRECEDING)
)
SELECT * EXCLUDE (e, j, w),
    e[-2] AS estabs_prev_qtr, ROUNDED{100 * (e[-1] - e[-2]); e[-2]; 2} AS estabs_qoq_pct_chg,
    j[-2] / 100 AS employment_prev_qtr, ROUNDED{100 * (j[-1] - j[-2]); j[-2]; 2} AS employment_qoq_pct_chg,
    w[-2] AS wages_prev_qtr, ROUNDED{100 * (w[-1] - w[-2]); w[-2]; 2} AS wages_qoq_pct_chg,
    ROUNDED{list_sum(e); list_count(e); 2} AS estabs_4q_avg,
    ROUNDED{list_sum(j); 100 * list_count(j); 2} AS employment_4q_avg,
    ROUNDED{list_sum(w); list_count(w); 2} AS wages_4q_avg,
    coalesce(
        if(e[-2] IS NULL, 'insufficient_history', NULL),
        if(0 < estabs_qoq_pct_chg AND 0 < oty_qtrly_estabs_pct_chg AND 0 <= ifnull(employment_qoq_pct_chg, 0),
            'positive_growth', NULL),
        if(0 > estabs_qoq_pct_chg AND 0 > oty_qtrly_estabs_pct_chg, 'negative_growth', 'mixed_growth')
    ) AS growth_signal_flag
FROM history
