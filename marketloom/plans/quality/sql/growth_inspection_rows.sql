-- The first fifty rows in series order.
-- uses: growth_panel
SELECT row_number() OVER (ORDER BY county_fips, sector_code, qcew_industry_code, period_id)::INT AS list_position,
    county_fips, qcew_industry_code, year, quarter, COLUMNS('^sector_'),
    qtrly_estabs, COLUMNS('^estabs_(prev|qoq)'), oty_qtrly_estabs_pct_chg,
    avg_monthly_employment, COLUMNS('^employment_(prev|qoq)'), total_qtrly_wages, COLUMNS('^wages_(prev|qoq)'),
    growth_signal_flag
FROM growth_panel QUALIFY list_position <= 50
