-- Sizes, null keys and ranges of the growth models.
-- uses: growth_scores
SELECT count(*) AS row_count, count(scoring_version) AS score_rows,
    count(*) - count(county_fips) AS null_county_fips, count(*) - count(state_fips) AS null_state_fips,
    count(*) - count(qcew_industry_code) AS null_qcew_industry_code,
    count(*) - count(year) AS null_year, count(*) - count(quarter) AS null_quarter,
    min(qtrly_estabs) AS min_establishments, max(qtrly_estabs) AS max_establishments,
    min(avg_monthly_employment) AS min_employment, max(avg_monthly_employment) AS max_employment,
    min(total_qtrly_wages) AS min_wages, max(total_qtrly_wages) AS max_wages,
    min(o) AS min_ongoing_growth_score, max(o) AS max_ongoing_growth_score, avg(o) AS avg_ongoing_growth_score,
    min(e) AS min_expected_growth_score, max(e) AS max_expected_growth_score, avg(e) AS avg_expected_growth_score
FROM growth_panel NATURAL LEFT JOIN (SELECT *, ongoing_growth_score AS o, expected_growth_score AS e FROM growth_scores)
