-- Size, recency, reach and match rates of both sources.
-- uses: growth_panel, lending_panel
WITH layers AS (
    SELECT 'qcew' AS source_name, 'raw' AS layer, loaded_at FROM qcew_raw
    UNION ALL BY NAME SELECT 'sba' AS source_name, 'raw' AS layer, loaded_at FROM loans_raw
    UNION ALL BY NAME SELECT 'qcew' AS source_name, 'staged' AS layer, period_id,
        county_fips IS NOT NULL AS matched, sector_code IS NOT NULL AS mapped FROM qcew_staged
    UNION ALL BY NAME SELECT 'sba' AS source_name, 'staged' AS layer, period_id, approval_date,
        has_county_fips AS matched, has_sector_mapping AS mapped FROM loans_staged
    UNION ALL BY NAME SELECT 'qcew' AS source_name, 'model' AS layer, COLUMNS('_fips|industry') FROM growth_panel
    UNION ALL BY NAME SELECT 'sba' AS source_name, 'model' AS layer, COLUMNS('_fips|industry') FROM lending_panel
    UNION ALL BY NAME SELECT unnest(['qcew', 'sba']) AS source_name
)
SELECT source_name, count(*) FILTER (layer = 'raw') AS raw_rows, count(*) FILTER (layer = 'staged') AS staged_rows,
    count(*) FILTER (layer = 'model') AS model_rows, max(loaded_at) AS latest_loaded_at,
    max(period_id) AS latest_period_id, max(approval_date) AS latest_approval_date,
    count(DISTINCT state_fips) AS states, count(DISTINCT county_fips) AS counties,
    count(DISTINCT qcew_industry_code) AS sectors,
    avg(matched::INT) AS county_match_rate, avg(mapped::INT) AS sector_mapping_rate
FROM layers GROUP BY ALL
