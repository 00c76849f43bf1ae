-- The fifty highest and lowest yearly changes.
-- uses: prototype_growth_metrics, market_size_features
SELECT list_name,
    row_number() OVER (PARTITION BY list_name
        ORDER BY if(list_name = 'top', -1, 1) * estabs_yoy_pct_chg, county_fips, qcew_industry_code, period_id)::INT
        AS list_position,
    county_fips, qcew_industry_code, year, quarter, qtrly_estabs, estabs_prev_year,
    COLUMNS('^(estabs|employment|wages)_yoy_pct_chg'), small_market_flag
FROM (SELECT *, unnest(['top', 'bottom']) AS list_name FROM prototype_growth_metrics NATURAL JOIN market_size_features)
QUALIFY list_position <= 50
