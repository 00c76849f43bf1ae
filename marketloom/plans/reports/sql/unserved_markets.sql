-- Sizeable markets without loans, and their last earlier loan.
-- uses: latest_mart
SELECT m.state_abbr, m.county_fips, m.qcew_industry_code, m.year, m.quarter, m.sector_name, qtrly_estabs,
    underserved_score, final_opportunity_score, opportunity_tier,
    l.latest_approval_date AS last_loan_date, m.period_id - l.period_id AS quarters_since_loan
FROM latest_mart m
ASOF LEFT JOIN lending_panel l
    ON l.county_fips = m.county_fips AND l.qcew_industry_code = m.qcew_industry_code AND m.period_id > l.period_id
WHERE qtrly_estabs >= 25 AND m.sba_loan_count = 0
