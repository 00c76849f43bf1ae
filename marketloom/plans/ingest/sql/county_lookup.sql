-- Exact keys, and the base keys that name one county only.
-- uses: gazetteer_entries
SELECT state_fips, 'exact' AS key_kind, exact_key AS match_key, max(county_fips) AS county_fips
FROM gazetteer_entries WHERE exact_key <> '' GROUP BY ALL
UNION ALL
SELECT state_fips, 'base', base_key, max(county_fips)
FROM gazetteer_entries WHERE base_key <> '' GROUP BY ALL HAVING count(DISTINCT county_fips) = 1
