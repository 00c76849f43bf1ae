-- Each county-quarter with its best sector.
-- uses: opportunity_mart
SELECT county_fips, period_id, state_abbr, count(*) OVER county AS sectors,
    avg(final_opportunity_score) OVER county AS avg_final_score, final_opportunity_score AS max_final_score,
    (sum(sba_loan_count) OVER county)::BIGINT AS loans, qcew_industry_code AS best_industry_code,
    opportunity_tier AS best_tier, top_lender_name AS best_top_lender_name
FROM opportunity_mart
WINDOW county AS (PARTITION BY county_fips, period_id)
QUALIFY row_number() OVER (county ORDER BY final_opportunity_score DESC, qcew_industry_code) = 1
