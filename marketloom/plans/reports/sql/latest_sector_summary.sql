-- Size and growth scores per sector in the last quarter.
-- uses: growth_scores
SELECT qcew_industry_code, sector_name, count(*) AS row_count, count(DISTINCT county_fips) AS counties,
    sum(ifnull(qtrly_estabs, 0))::BIGINT AS establishments, fsum(avg_monthly_employment) AS employment,
    sum(ifnull(total_qtrly_wages, 0))::BIGINT AS wages,
    ROUNDED{sum(100 * ongoing_growth_score); 100 * count(*); 2} AS avg_ongoing_growth_score,
    ROUNDED{sum(100 * expected_growth_score); 100 * count(*); 2} AS avg_expected_growth_score,
    count(*) FILTER (ongoing_growth_score >= 60) AS high_ongoing_growth_markets,
    count(*) FILTER (expected_growth_score >= 60) AS high_expected_growth_markets
FROM growth_panel NATURAL JOIN growth_scores
WHERE period_id = (SELECT max(period_id) FROM growth_panel)
GROUP BY ALL
