-- The revised mart, compared with the starting one.
-- uses: starting_mart, revised_mart
SELECT *,
    CASE previous_final_score = final_opportunity_score WHEN true THEN 'same_score' WHEN false THEN 'rescored'
        ELSE 'inserted' END AS change_kind
FROM (
    SELECT county_fips, qcew_industry_code, year, quarter, qtrly_estabs, COLUMNS('^sba_(loan_count|gross)'),
        COLUMNS('(growth|underserved|opportunity)_score$'), opportunity_tier
    FROM revised_mart
)
NATURAL LEFT JOIN (
    SELECT county_fips, qcew_industry_code, year, quarter,
        final_opportunity_score AS previous_final_score, opportunity_tier AS previous_tier
    FROM starting_mart
)
