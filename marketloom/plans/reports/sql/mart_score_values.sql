-- One row per market-quarter and score.
-- uses: opportunity_mart
UNPIVOT (SELECT county_fips, qcew_industry_code, period_id, COLUMNS('_score$') FROM opportunity_mart)
ON COLUMNS('_score$') INTO NAME score_name VALUE value
