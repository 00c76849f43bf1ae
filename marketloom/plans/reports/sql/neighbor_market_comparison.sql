-- Each market beside its five nearest counties, found by comparing every pair.
-- uses: gazetteer_entries, opportunity_mart
WITH newest AS (
    SELECT DISTINCT ON (county_fips) county_fips, latitude, longitude
    FROM gazetteer_entries ORDER BY parse_filename(file_name) DESC, name DESC, latitude DESC, longitude DESC
),
points AS (
    SELECT county_fips, radians(latitude) AS phi, radians(longitude) AS lam,
        [cos(phi) * cos(lam), cos(phi) * sin(lam), sin(phi)] AS direction
    FROM newest WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
links AS (
    SELECT a.county_fips, b.county_fips AS neighbor,
        round(2 * 6371000 * asin(least(list_distance(a.direction, b.direction) / 2, 1)))::BIGINT AS metres
    FROM points a JOIN points b ON a.county_fips <> b.county_fips
    QUALIFY row_number() OVER (PARTITION BY a.county_fips ORDER BY metres, neighbor) <= 5
),
around AS (
    SELECT l.*, qcew_industry_code, period_id, final_opportunity_score AS score, sba_loan_count AS loans
    FROM links l JOIN opportunity_mart m ON m.county_fips = neighbor
)
SELECT county_fips, qcew_industry_code, year, quarter, final_opportunity_score, opportunity_tier, sba_loan_count,
    count(neighbor) AS neighbor_markets, ifnull(sum(loans), 0)::BIGINT AS neighbor_loans,
    avg(score) AS neighbor_avg_score, first(neighbor ORDER BY score DESC, neighbor) AS best_neighbor_fips,
    max(score) AS best_neighbor_score, first(metres ORDER BY score DESC, neighbor) AS best_neighbor_distance_m
FROM opportunity_mart LEFT JOIN around USING (county_fips, qcew_industry_code, period_id)
GROUP BY ALL
