-- The final score under the five-part weights, beside the first version.
-- uses: opportunity_mart
WITH scores AS (
    SELECT county_fips, qcew_industry_code, year, quarter, final_opportunity_score AS v1_score,
        ROUNDED{3000 * (ongoing_growth_score + expected_growth_score) + 2500 * underserved_score
            + 1000 * lender_fragmentation_score + 500 * lending_momentum_score; 10000; 2} AS v2_score,
        round(v2_score - v1_score, 2) AS score_change, opportunity_tier AS v1_tier
    FROM opportunity_mart
)
SELECT scores.*, opportunity_tier AS v2_tier, v1_tier <> opportunity_tier AS tier_changed,
    dense_rank() OVER (PARTITION BY year, quarter ORDER BY v1_score DESC)::INT AS v1_rank,
    dense_rank() OVER (PARTITION BY year, quarter ORDER BY v2_score DESC)::INT AS v2_rank
FROM scores ASOF JOIN opportunity_tiers ON v2_score >= score_floor
