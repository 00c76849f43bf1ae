-- The revised panel, compared with the first.
-- uses: market_panel, revised_panel
SELECT now.* EXCLUDE (staged_rows, measures),
    CASE WHEN was.measures IS NULL THEN 'inserted' WHEN was.measures = now.measures THEN 'unchanged' ELSE 'updated' END
        AS change_kind
FROM (SELECT *, [x + 0 FOR x IN [*COLUMNS('qtrly|^avg_')]]::VARCHAR AS measures FROM revised_panel) now
LEFT JOIN (SELECT *, [x + 0 FOR x IN [*COLUMNS('qtrly|^avg_')]]::VARCHAR AS measures FROM market_panel) was
    USING (county_fips, qcew_industry_code, period_id)
