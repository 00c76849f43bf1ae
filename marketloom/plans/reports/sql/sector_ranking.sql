-- Sectors by their high-opportunity markets.
-- uses: latest_mart
WITH sectors AS (
    SELECT qcew_industry_code, sector_name, count(*) AS row_count,
        count(*) FILTER (final_opportunity_score >= 70) AS high_or_better_rows,
        avg((100 * final_opportunity_score)::BIGINT) / 100 AS avg_final_score,
        avg(underserved_score) AS avg_underserved_score, sum(ifnull(qtrly_estabs, 0))::BIGINT AS total_establishments,
        sum(sba_loan_count)::BIGINT AS total_sba_loans, sum(sba_gross_approval_amount)::DECIMAL(28, 2)
            AS total_sba_amount
    FROM latest_mart GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY high_or_better_rows DESC, avg_final_score DESC, qcew_industry_code)::INT
    AS list_position, *
FROM sectors
