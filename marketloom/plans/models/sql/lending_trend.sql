-- Lending of the last four quarters against the four before.
-- uses: growth_panel, lending_panel
WITH totals AS (
    SELECT g.county_fips, g.qcew_industry_code, g.year, g.quarter, g.period_id,
        sum(if(g.period_id - l.period_id < 4, sba_loan_count, 0))::BIGINT AS loans_4q,
        sum(if(g.period_id - l.period_id >= 4, sba_loan_count, 0))::BIGINT AS loans_prior_4q,
        sum(if(g.period_id - l.period_id < 4, sba_gross_approval_amount, 0))::DECIMAL(28, 2) AS amount_4q,
        sum(if(g.period_id - l.period_id >= 4, sba_gross_approval_amount, 0))::DECIMAL(28, 2) AS amount_prior_4q
    FROM growth_panel g
    LEFT JOIN lending_panel l ON l.county_fips = g.county_fips AND l.qcew_industry_code = g.qcew_industry_code
        AND l.period_id BETWEEN g.period_id - 7 AND g.period_id
    GROUP BY ALL
)
SELECT *, ROUNDED{100 * (loans_4q - loans_prior_4q); loans_prior_4q; 2} AS loans_trend_pct,
    ROUNDED{10000 * (amount_4q - amount_prior_4q); 100 * amount_prior_4q; 2} AS amount_trend_pct
FROM totals
