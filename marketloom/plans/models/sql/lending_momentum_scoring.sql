-- Momentum as the rank of a market's lending change among the peers that move the same way.
-- uses: lending_trend, opportunity_mart
WITH paces AS (
    SELECT *,
        ifnull((loans_4q - loans_prior_4q) * abs(loans_4q - loans_prior_4q) / nullif(loans_4q + loans_prior_4q, 0), 0)
            AS l,
        ifnull((100 * (amount_4q - amount_prior_4q))::BIGINT
            / nullif((100 * (abs(amount_4q) + abs(amount_prior_4q)))::BIGINT, 0), 0) AS a
    FROM lending_trend
),
ranked AS (
    SELECT *, 2 * count(*) OVER by_loans AS l_steps, 2 * count(*) OVER by_amount AS a_steps,
        sign(l) * (rank() OVER (by_loans ORDER BY abs(l)) + count(*) OVER (by_loans ORDER BY abs(l)) - 1) AS l_lead,
        sign(a) * (rank() OVER (by_amount ORDER BY abs(a)) + count(*) OVER (by_amount ORDER BY abs(a)) - 1) AS a_lead
    FROM paces
    WINDOW by_loans AS (PARTITION BY period_id, qcew_industry_code, sign(l)),
        by_amount AS (PARTITION BY period_id, qcew_industry_code, sign(a))
),
scored AS (
    SELECT 'opportunity_score_v2_momentum' AS scoring_version,
        ranked.* EXCLUDE (l, a, l_steps, a_steps, l_lead, a_lead),
        ROUNDED{50 * l_steps * a_steps + 30 * l_lead * a_steps + 20 * a_lead * l_steps; l_steps * a_steps; 2}
            AS momentum,
        ROUNDED{3000 * (ongoing_growth_score + expected_growth_score) + 2500 * underserved_score
            + 1000 * lender_fragmentation_score + 500 * momentum; 10000; 2} AS final,
        final_opportunity_score AS baseline_score, opportunity_tier AS baseline_tier
    FROM ranked JOIN opportunity_mart USING (county_fips, qcew_industry_code, period_id)
)
SELECT scored.* EXCLUDE (momentum, final, baseline_score, baseline_tier), momentum AS lending_momentum_score,
    final AS final_opportunity_score, opportunity_tier, baseline_score, baseline_tier
FROM scored ASOF JOIN opportunity_tiers ON final >= score_floor
