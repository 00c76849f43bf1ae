-- Keys with more than one staged row.
-- uses: qcew_staged
SELECT county_fips, qcew_industry_code, year, quarter, count(*) AS row_count
FROM qcew_staged GROUP BY ALL HAVING row_count > 1
