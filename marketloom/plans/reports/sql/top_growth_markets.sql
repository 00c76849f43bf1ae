-- The two lists of 25.
-- uses: growth_scores
WITH lists AS (
    SELECT 'ongoing' AS list_name, *,
        row_number() OVER (ORDER BY period_id DESC, ongoing_growth_score DESC, county_fips, qcew_industry_code) AS place
    FROM growth_scores
    UNION ALL
    SELECT 'expected', *, row_number() OVER (
        ORDER BY expected_growth_score DESC, ongoing_growth_score DESC, county_fips, qcew_industry_code)
    FROM growth_scores WHERE period_id = (SELECT max(period_id) FROM growth_scores)
)
SELECT list_name, place::INT AS list_position, state_abbr, county_fips, qcew_industry_code, year, quarter, sector_name,
    qtrly_estabs, avg_monthly_employment, oty_qtrly_estabs_pct_chg, estabs_qoq_pct_chg, COLUMNS('_growth_(score|tier)')
FROM lists NATURAL JOIN growth_panel
WHERE place <= 25
