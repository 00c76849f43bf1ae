-- Staged rows without a sector, by source and code.
-- uses: qcew_staged, loans_staged
SELECT 'qcew' AS source_name, qcew_industry_code, count(*) AS row_count
FROM qcew_staged WHERE sector_code IS NULL GROUP BY ALL
UNION ALL
SELECT 'sba', qcew_industry_code, count(*) FROM loans_staged WHERE NOT has_sector_mapping GROUP BY ALL
