-- Moves between tiers from one quarter to the next.
-- uses: opportunity_mart
SELECT now.period_id, ifnull(was.opportunity_tier, 'None') AS from_tier, now.opportunity_tier AS to_tier,
    count(*) AS markets, avg(now.final_opportunity_score - was.final_opportunity_score) AS avg_score_change
FROM opportunity_mart now
LEFT JOIN opportunity_mart was ON was.county_fips = now.county_fips
    AND was.qcew_industry_code = now.qcew_industry_code AND was.period_id = now.period_id - 1
GROUP BY ALL
