-- Lags, changes, rolling statistics and acceleration.
-- uses: market_panel
WITH history AS (
    SELECT county_fips, qcew_industry_code, year, quarter, period_id,
        list(qtrly_estabs) OVER recent AS e, list((100 * avg_monthly_employment)::BIGINT) OVER recent AS j,
        list(total_qtrly_wages) OVER recent AS w, list(avg_wkly_wage) OVER recent AS p
    FROM market_panel
    WINDOW recent AS (PARTITION BY county_fips, qcew_industry_code ORDER BY period_id ROWS 4 PRECEDING)
)
SELECT * EXCLUDE (e, j, w, p),
    e[-2] AS estabs_prev_qtr, e[-5] AS estabs_prev_year,
    ROUNDED{100 * (e[-1] - e[-2]); greatest(e[-2], 0); 6} AS estabs_qoq_pct_chg,
    ROUNDED{100 * (e[-1] - e[-5]); greatest(e[-5], 0); 6} AS estabs_yoy_pct_chg,
    if(list_count(e[-4:]) > 1, ROUNDED{list_sum(e[-4:]); list_count(e[-4:]); 6}, NULL) AS estabs_4q_avg,
    if(list_count(e[-4:]) > 2, round(list_stddev_samp([x - list_min(e) FOR x IN e[-4:]]), 6), NULL)
        AS estabs_4q_std,
    j[-2] / 100 AS employment_prev_qtr, j[-5] / 100 AS employment_prev_year,
    ROUNDED{100 * (j[-1] - j[-2]); greatest(j[-2], 0); 6} AS employment_qoq_pct_chg,
    ROUNDED{100 * (j[-1] - j[-5]); greatest(j[-5], 0); 6} AS employment_yoy_pct_chg,
    if(list_count(j[-4:]) > 1, ROUNDED{list_sum(j[-4:]); 100 * list_count(j[-4:]); 6}, NULL) AS employment_4q_avg,
    if(list_count(j[-4:]) > 2, round(list_stddev_samp([x - list_min(j) FOR x IN j[-4:]]) / 100, 6), NULL)
        AS employment_4q_std,
    w[-2] AS wages_prev_qtr, w[-5] AS wages_prev_year,
    ROUNDED{100 * (w[-1] - w[-2]); greatest(w[-2], 0); 6} AS wages_qoq_pct_chg,
    ROUNDED{100 * (w[-1] - w[-5]); greatest(w[-5], 0); 6} AS wages_yoy_pct_chg,
    if(list_count(w[-4:]) > 1, ROUNDED{list_sum(w[-4:]); list_count(w[-4:]); 6}, NULL) AS wages_4q_avg,
    if(list_count(w[-4:]) > 2, round(list_stddev_samp([x - list_min(w) FOR x IN w[-4:]]), 6), NULL)
        AS wages_4q_std,
    p[-2] AS avg_wkly_wage_prev_qtr, p[-5] AS avg_wkly_wage_prev_year,
    ROUNDED{100 * (p[-1] - p[-2]); greatest(p[-2], 0); 6} AS avg_wkly_wage_qoq_pct_chg,
    ROUNDED{100 * (p[-1] - p[-5]); greatest(p[-5], 0); 6} AS avg_wkly_wage_yoy_pct_chg,
    if(list_count(p[-4:]) > 1, ROUNDED{list_sum(p[-4:]); list_count(p[-4:]); 6}, NULL) AS avg_wkly_wage_4q_avg,
    if(list_count(p[-4:]) > 2, round(list_stddev_samp([x - list_min(p) FOR x IN p[-4:]]), 6), NULL)
        AS avg_wkly_wage_4q_std,
    round(estabs_qoq_pct_chg - ROUNDED{100 * (e[-2] - e[-3]); greatest(e[-3], 0); 6}, 6) AS estabs_growth_acceleration,
    round(employment_qoq_pct_chg - ROUNDED{100 * (j[-2] - j[-3]); greatest(j[-3], 0); 6}, 6)
        AS employment_growth_acceleration,
    round(wages_qoq_pct_chg - ROUNDED{100 * (w[-2] - w[-3]); greatest(w[-3], 0); 6}, 6) AS wage_growth_acceleration
FROM history
