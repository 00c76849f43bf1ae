-- Size ratios, flags and the confidence band.
-- uses: market_panel
SELECT county_fips, qcew_industry_code, year, quarter, qtrly_estabs,
    avg_monthly_employment / nullif(greatest(qtrly_estabs, 0), 0) AS employment_per_establishment,
    total_qtrly_wages / nullif(greatest(qtrly_estabs, 0), 0) AS wages_per_establishment,
    total_qtrly_wages / nullif(greatest(avg_monthly_employment, 0), 0) AS wages_per_employee,
    ifnull(qtrly_estabs < 10, false) AS small_market_flag, ifnull(qtrly_estabs < 5, false) AS very_small_market_flag,
    ifnull(qtrly_estabs = 0, false) AS zero_estabs_flag,
    oty_qtrly_estabs_pct_chg IS NULL AS missing_source_estabs_yoy_flag,
    ifnull(abs(oty_qtrly_estabs_pct_chg) > 100, false) AS extreme_source_estabs_yoy_flag,
    ['very_low', 'low', 'medium', 'high'][1 + len([1 FOR least IN [5, 10, 25] IF qtrly_estabs >= least])]
        AS score_confidence
FROM market_panel
