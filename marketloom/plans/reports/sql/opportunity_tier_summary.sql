-- The average market of each tier.
-- uses: opportunity_mart
SELECT opportunity_tier, count(*) AS row_count, avg(final_opportunity_score) AS avg_final_score,
    avg(underserved_score) AS avg_underserved_score, avg(COLUMNS('.*_growth_score')) AS "avg_\0",
    avg(sba_loans_per_100_establishments) AS avg_sba_loans_per_100_estabs,
    avg(sba_dollars_per_establishment) AS avg_sba_dollars_per_estab
FROM opportunity_mart GROUP BY ALL
