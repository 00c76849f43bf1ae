-- What the growth panel holds per quarter.
-- uses: growth_panel
SELECT year, quarter, period_id, year || ' Q' || quarter AS period_label, count(*) AS row_count,
    count(DISTINCT state_fips) AS states, count(DISTINCT county_fips) AS counties,
    count(DISTINCT qcew_industry_code) AS sectors, sum(qtrly_estabs)::BIGINT AS establishments,
    fsum(avg_monthly_employment) AS employment, sum(total_qtrly_wages)::BIGINT AS wages
FROM growth_panel GROUP BY ALL
