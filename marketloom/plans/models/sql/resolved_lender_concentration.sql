-- Concentration with each lender under its canonical name.
-- uses: lending_panel, lender_name_clusters
WITH lenders AS (
    SELECT county_fips, qcew_industry_code, year, quarter, canonical_name, count(*) AS n,
        (100 * sum(gross))::HUGEINT AS cents
    FROM usable_loans LEFT JOIN lender_name_clusters USING (lender_name) GROUP BY ALL
),
markets AS (
    SELECT county_fips, qcew_industry_code, year, quarter, count(canonical_name) AS resolved_lender_count,
        first(canonical_name ORDER BY canonical_name IS NULL, cents DESC, n DESC, canonical_name) AS leader,
        sum(cents * cents) FILTER (canonical_name IS NOT NULL) AS squares, sum(cents) * sum(cents) AS whole
    FROM lenders GROUP BY ALL
)
SELECT county_fips, qcew_industry_code, year, quarter, active_lender_count, lender_hhi_by_amount,
    lender_concentration_tier, resolved_lender_count, leader AS resolved_top_lender_name,
    ROUNDED{squares; whole; 4} AS resolved_hhi_by_amount,
    CASE WHEN squares IS NULL OR whole = 0 THEN 'unknown' WHEN 100 * squares < 15 * whole THEN 'fragmented'
        WHEN 100 * squares < 25 * whole THEN 'moderate_concentration' ELSE 'high_concentration' END AS resolved_tier,
    resolved_tier <> lender_concentration_tier AS tier_changed
FROM lending_panel NATURAL JOIN markets
