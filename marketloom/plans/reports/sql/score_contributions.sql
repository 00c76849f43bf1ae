-- The points of each basic score, with the underserved weight passed on to its parts.
-- uses: latest_mart
SELECT county_fips, qcew_industry_code, year, quarter, final_opportunity_score, component, component_score,
    CASE component[1] WHEN 'o' THEN 0.425 WHEN 'e' THEN 0.515 ELSE 0.06 END::DOUBLE AS weight,
    weight * component_score AS points, points - 50 * weight AS points_over_neutral
FROM latest_mart
UNPIVOT (component_score FOR component IN (ongoing_growth_score, expected_growth_score, low_lending_penetration_score))
