-- Growth, lending and all scores per market-quarter.
-- uses: growth_scores, lending_penetration, opportunity_tiers
WITH scores AS (
    SELECT county_fips, qcew_industry_code, period_id,
        (100 * ongoing_growth_score)::BIGINT AS ongoing, (100 * expected_growth_score)::BIGINT AS expected,
        (55 * expected + 25 * ongoing + 20 * (100 * low_lending_penetration_score)::BIGINT + 50) // 100 AS underserved,
        ((35 * (ongoing + expected) + 30 * underserved + 50) // 100) / 100 AS final
    FROM growth_scores NATURAL JOIN lending_penetration
)
SELECT 'opportunity_score_v1' AS scoring_version, g.*,
    ongoing_growth_score, expected_growth_score, ongoing_growth_tier, expected_growth_tier,
    p.sba_loan_count, p.sba_gross_approval_amount,
    ifnull(COLUMNS('^(sba_(initial|current|jobs)|active_lender|loans_missing)_.*'), 0) AS "\0",
    avg_gross_loan_amount, top_lender_name, ifnull(COLUMNS('^top_lender_(loan|gross)_.*'), 0) AS "\0",
    COLUMNS('^(top_lender_share|lender_hhi)_'),
    ifnull(lender_concentration_tier, 'No SBA activity') AS lender_concentration_tier,
    first_approval_date, latest_approval_date, COLUMNS('_per_|penetration_score'),
    underserved / 100 AS underserved_score, lender_fragmentation_score, 50::DOUBLE AS lending_momentum_score,
    final AS final_opportunity_score, opportunity_tier, recommendation
FROM growth_panel g
JOIN growth_scores USING (county_fips, qcew_industry_code, period_id)
JOIN lending_penetration p USING (county_fips, qcew_industry_code, period_id)
JOIN scores USING (county_fips, qcew_industry_code, period_id)
LEFT JOIN lending_panel USING (county_fips, qcew_industry_code, period_id)
ASOF JOIN opportunity_tiers ON final >= score_floor
