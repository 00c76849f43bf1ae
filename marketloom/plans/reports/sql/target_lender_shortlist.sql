-- The five most active lenders around each market of the top tier, counted loan by loan.
-- uses: usable_loans, lender_name_clusters, opportunity_mart
WITH counted AS (
    SELECT m.county_fips, m.qcew_industry_code, m.year, m.quarter, final_opportunity_score, canonical_name,
        count(*) FILTER (l.county_fips = m.county_fips AND l.qcew_industry_code = m.qcew_industry_code) AS market_loans,
        count(*) FILTER (l.county_fips = m.county_fips) AS county_loans,
        count(*) FILTER (l.qcew_industry_code = m.qcew_industry_code) AS state_sector_loans
    FROM opportunity_mart m
    JOIN usable_loans l ON l.state_fips = m.state_fips AND l.period_id BETWEEN m.period_id - 3 AND m.period_id
    JOIN lender_name_clusters USING (lender_name)
    WHERE opportunity_tier = 'Very High'
    GROUP BY ALL
)
SELECT county_fips, qcew_industry_code, year, quarter, final_opportunity_score,
    row_number() OVER (PARTITION BY county_fips, qcew_industry_code, year, quarter
        ORDER BY market_loans DESC, county_loans DESC, state_sector_loans DESC, canonical_name)::INT AS list_position,
    canonical_name, market_loans, county_loans, state_sector_loans
FROM counted
WHERE county_loans + state_sector_loans > 0
QUALIFY list_position <= 5
