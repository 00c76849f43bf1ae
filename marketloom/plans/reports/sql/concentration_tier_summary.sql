-- Lending per concentration tier.
-- uses: lending_panel
SELECT lender_concentration_tier, count(*) AS row_count, sum(sba_loan_count)::BIGINT AS loans,
    sum(sba_gross_approval_amount)::DECIMAL(28, 2) AS gross_approval_amount, avg(lender_hhi_by_amount)
        AS avg_hhi_amount,
    avg(top_lender_share_by_amount) AS avg_top_lender_share_amount
FROM lending_panel GROUP BY ALL
