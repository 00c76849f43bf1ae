-- Lending per establishment and its rank among peers. Ratios are ranked as whole numbers of 1e-18.
-- uses: growth_panel, lending_panel
WITH markets AS (
    SELECT county_fips, qcew_industry_code, year, quarter, period_id, qtrly_estabs,
        ifnull(sba_loan_count, 0) AS sba_loan_count, ifnull(sba_gross_approval_amount, 0) AS sba_gross_approval_amount,
        if(qtrly_estabs > 0, qtrly_estabs, NULL) AS base, lender_hhi_by_amount AS hhi
    FROM growth_panel LEFT JOIN lending_panel USING (county_fips, qcew_industry_code, year, quarter, period_id)
),
ranked AS (
    SELECT *, greatest(count(*) OVER peers - 1, 1) AS rivals,
        60 * (rank() OVER (peers ORDER BY ifnull(sba_loan_count * 1e18::HUGEINT // base, 0)) - 1)
        + 40 * (rank() OVER (peers ORDER BY
            ifnull((100 * sba_gross_approval_amount)::HUGEINT * 1e16::HUGEINT // base, 0)) - 1) AS points
    FROM markets
    WINDOW peers AS (PARTITION BY period_id, qcew_industry_code)
)
SELECT * EXCLUDE (base, hhi, rivals, points),
    100 * sba_loan_count / base AS sba_loans_per_100_establishments,
    sba_gross_approval_amount::DOUBLE / base AS sba_dollars_per_establishment,
    ROUNDED{points; rivals; 2} AS lending_penetration_score,
    ROUNDED{100 * rivals - points; rivals; 2} AS low_lending_penetration_score,
    ifnull(if(hhi > 1, 0, round(100 - 100 * hhi, 2)), 50) AS lender_fragmentation_score
FROM ranked
