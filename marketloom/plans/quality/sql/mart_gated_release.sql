-- Each mart row with the critical checks that it breaks.
-- uses: qcew_staged, lending_panel, opportunity_mart, dq_current_status
WITH loads AS (SELECT county_fips, qcew_industry_code, period_id, count(*) AS n FROM qcew_staged GROUP BY ALL),
judged AS (
    SELECT *, state_abbr IS NULL OR state_name IS NULL AS nameless, nullif(concat_ws(',',
        if(nameless, 'opportunity_mart_key_fields_not_null', NULL),
        if(least(qtrly_estabs, sba_gross_approval_amount) < 0, 'opportunity_mart_non_negative_market_values', NULL),
        if(qtrly_estabs < 0, 'qcew_establishments_non_negative', NULL),
        if(nameless, 'qcew_key_fields_not_null', NULL),
        if(n > 1, 'qcew_unique_county_industry_quarter_key', NULL),
        if(least(sba_gross_approval_amount, sba_initial_approval_amount, sba_current_approval_amount) < 0,
            'sba_amounts_non_negative', NULL),
        if(sba_jobs_supported < 0, 'sba_counts_non_negative', NULL),
        if(nameless AND sba_loan_count > 0, 'sba_key_fields_not_null', NULL),
        if(lender_hhi_by_amount > 1, 'sba_lender_hhi_between_0_and_1', NULL),
        if(top_lender_share_by_amount NOT BETWEEN 0 AND 1, 'sba_top_lender_shares_between_0_and_1', NULL)
    ), '') AS failed_checks
    FROM opportunity_mart JOIN loads USING (county_fips, qcew_industry_code, period_id)
)
SELECT scoring_version, county_fips, qcew_industry_code, year, quarter, final_opportunity_score, opportunity_tier,
    CASE WHEN failed_checks IS NOT NULL THEN 'quarantined'
        WHEN EXISTS (FROM dq_current_status WHERE severity = 'ERROR' AND expected_value <> '0' AND status = 'FAIL')
        THEN 'held' ELSE 'published' END AS release_status,
    failed_checks
FROM judged
