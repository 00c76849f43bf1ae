-- The dashboard extract.
-- uses: opportunity_mart
SELECT scoring_version, COLUMNS('^state_'), county_fips, qcew_industry_code, COLUMNS('^sector_'), year, quarter,
    period_id, qtrly_estabs, COLUMNS('(growth|underserved|fragmentation|opportunity)_score$'), opportunity_tier,
    recommendation, COLUMNS('^sba_(loan|gross)'), active_lender_count, top_lender_name, COLUMNS('_by_amount$'),
    lender_concentration_tier, period_id = max(period_id) OVER () AS is_latest_period,
    state_abbr || ' - ' || county_fips AS county_display, qcew_industry_code || ' - ' || sector_name AS sector_display,
    if(sba_loan_count > 0, 'SBA activity present', 'No SBA activity') AS sba_activity_status,
    if(final_opportunity_score >= 70, 'High priority', 'Lower priority') AS high_opportunity_flag,
    rtrim(rtrim(printf('%.2f', ROUNDED{100 * sba_loan_count; greatest(qtrly_estabs, 0); 2}), '0'), '.')
        || ' loans per 100 establishments' AS lending_penetration_label
FROM opportunity_mart
