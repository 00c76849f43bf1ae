-- The latest quarter by the lead candidate score.
-- uses: prototype_scores, market_size_features
SELECT row_number() OVER (ORDER BY ongoing_growth_score_yoy_v0 DESC, county_fips, qcew_industry_code)::INT
        AS list_position,
    county_fips, qcew_industry_code, year || ' Q' || quarter AS period_label, qtrly_estabs,
    COLUMNS('^(estabs|employment|wages)_yoy_pct_chg'), COLUMNS('_v0$'), score_confidence
FROM prototype_scores NATURAL JOIN prototype_growth_metrics NATURAL JOIN market_size_features
WHERE period_id = (SELECT max(period_id) FROM prototype_scores)
