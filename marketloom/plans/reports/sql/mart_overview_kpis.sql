-- Headline figures for all quarters and for the last.
-- uses: latest_mart
SELECT period_scope, count(county_fips) AS row_count, count(DISTINCT state_fips) AS states,
    count(DISTINCT county_fips) AS counties, count(DISTINCT qcew_industry_code) AS sectors,
    min(period_id) AS min_period_id, max(period_id) AS max_period_id,
    count(*) FILTER (opportunity_tier = 'Very High') AS very_high_markets,
    count(*) FILTER (opportunity_tier = 'High') AS high_markets,
    avg(final_opportunity_score) AS avg_final_score, max(latest_approval_date) AS latest_approval_date
FROM (
    SELECT 'all' AS period_scope, * FROM opportunity_mart
    UNION ALL BY NAME SELECT 'latest' AS period_scope, * FROM latest_mart
    UNION ALL BY NAME SELECT unnest(['all', 'latest']) AS period_scope
)
GROUP BY ALL
