-- Volume and match rates per day of loading.
-- uses: loans_staged
SELECT loaded_at::DATE AS load_date, count(*) - count(approval_date) AS raw_rows, count(approval_date) AS staged_rows,
    count(*) FILTER (county_state_fips_match AND has_sector_mapping) AS usable_rows,
    avg(has_county_fips::INT) AS county_match_rate, avg(has_sector_mapping::INT) AS sector_mapping_rate,
    min(approval_date) AS first_approval_date, max(approval_date) AS latest_approval_date
FROM (SELECT loaded_at FROM loans_raw UNION ALL BY NAME FROM loans_staged)
GROUP BY ALL
