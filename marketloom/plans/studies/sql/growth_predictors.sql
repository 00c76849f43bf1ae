-- The sixteen features of every market-quarter, with its targets where it has some.
-- uses: prototype_scores, future_growth_targets
SELECT county_fips, qcew_industry_code, period_id, qtrly_estabs, avg_monthly_employment, total_qtrly_wages,
    avg_wkly_wage, COLUMNS('^(estabs|employment|wages)_..._pct_chg|_acceleration$|_v0$|^next_.*_chg|^positive_'),
    split_name
FROM market_panel NATURAL JOIN prototype_growth_metrics NATURAL JOIN prototype_scores
NATURAL LEFT JOIN future_growth_targets
