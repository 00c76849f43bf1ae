-- The prepared slices, typed as the raw census table.
-- uses: qcew_slice_prepare
SELECT COLUMNS('^source_|_fips$|_code$|_title$'), TIMESTAMP '2000-01-01' AS loaded_at,
    try_cast(round(try_cast(COLUMNS('^(year|qtr)$') AS DECIMAL(38, 10))) AS INT) AS "\0",
    try_cast(round(try_cast(COLUMNS('^(oty_)?(qtrly_[a-z]+|month._emplvl|t[a-z]+_qtrly_wages|avg_wkly_wage)(_chg)?$')
        AS DECIMAL(38, 10))) AS BIGINT) AS "\0",
    try_cast(COLUMNS('^.*_pct_chg$') AS DOUBLE) AS "\0"
FROM qcew_slice_prepare
