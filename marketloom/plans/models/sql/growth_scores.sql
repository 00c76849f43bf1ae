-- Percentile ranks of the clamped features among peers, and the two scores made of them.
-- Values are whole numbers in units of 1e-8, so that interpolated percentiles are exact.
-- uses: growth_features
WITH weights(feature, ongoing, expected) AS (
    VALUES ('estabs_yoy', 35, 0), ('estabs_qoq', 15, 0), ('employment_qoq', 15, 0), ('wages_yoy', 15, 10),
        ('establishment_scale', 20, 0), ('estabs_4q_trend', 0, 35), ('estabs_acceleration', 0, 20),
        ('employment_4q_trend', 0, 20), ('estabs_stability', 0, 15)
),
long AS (
    SELECT * EXCLUDE (value), (value * 1e6)::HUGEINT * 100 AS units
    FROM growth_features
    UNPIVOT INCLUDE NULLS (value FOR feature IN (estabs_yoy, estabs_qoq, employment_qoq, wages_yoy,
        establishment_scale, estabs_4q_trend, estabs_acceleration, employment_4q_trend, estabs_stability))
),
sorted AS (
    SELECT period_id, qcew_industry_code, feature, list(units ORDER BY units) AS v, count(units) - 1 AS last,
        greatest(count(*) - 1, 1) AS rivals
    FROM long GROUP BY ALL
),
cuts AS (
    SELECT * EXCLUDE (v, last),
        [(v[last * p // 100 + 1] * (100 - last * p % 100) + v[(last * p + 99) // 100 + 1] * (last * p % 100)) // 100
            FOR p IN [5, 50, 95]] AS cut
    FROM sorted
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY period_id, qcew_industry_code, feature
        ORDER BY list_sort([cut[1], ifnull(units, cut[2]), cut[3]])[2]) - 1 AS beaten
    FROM long JOIN cuts USING (period_id, qcew_industry_code, feature) JOIN weights USING (feature)
),
scored AS (
    SELECT county_fips, qcew_industry_code, year, quarter, period_id,
        map(list(feature), list(ROUNDED{100 * beaten; rivals; 2})) AS part,
        ROUNDED{sum(ongoing * beaten); max(rivals); 2} AS ongoing_growth_score,
        ROUNDED{sum(expected * beaten); max(rivals); 2} AS expected_growth_score,
        ['very_low', 'low', 'moderate', 'high', 'very_high', 'very_high'] AS tiers
    FROM ranked GROUP BY ALL
)
SELECT 'qcew_growth_v1' AS scoring_version, county_fips, qcew_industry_code, year, quarter, period_id,
    part['estabs_yoy'] AS estabs_yoy_component_score,
    part['estabs_qoq'] AS estabs_qoq_component_score,
    part['employment_qoq'] AS employment_qoq_component_score,
    part['wages_yoy'] AS wages_yoy_component_score,
    part['establishment_scale'] AS establishment_scale_component_score,
    part['estabs_4q_trend'] AS estabs_4q_trend_component_score,
    part['estabs_acceleration'] AS estabs_acceleration_component_score,
    part['employment_4q_trend'] AS employment_4q_trend_component_score,
    part['estabs_stability'] AS estabs_stability_component_score,
    ongoing_growth_score, expected_growth_score,
    tiers[floor(ongoing_growth_score / 20)::INT + 1] AS ongoing_growth_tier,
    tiers[floor(expected_growth_score / 20)::INT + 1] AS expected_growth_tier
FROM scored
