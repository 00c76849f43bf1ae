-- Markets and lending by the panels they appear in.
-- uses: growth_panel, lending_panel
SELECT year, quarter, qcew_industry_code,
    if(model_version IS NULL, 'census_only', if(growth_signal_flag IS NULL, 'lending_only', 'both')) AS presence,
    count(*) AS markets, sum(ifnull(sba_loan_count, 0))::BIGINT AS loans,
    sum(ifnull(sba_gross_approval_amount, 0))::DECIMAL(28, 2) AS gross_approval_amount
FROM growth_panel FULL JOIN lending_panel USING (county_fips, qcew_industry_code, year, quarter)
GROUP BY ALL
