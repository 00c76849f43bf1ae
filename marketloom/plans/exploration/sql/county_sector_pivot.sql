-- Latest establishments and observed quarters per county and target sector.
-- uses: market_panel
WITH wide AS (
    FROM (
        SELECT county_fips, qcew_industry_code,
            if(period_id = max(period_id) OVER (), ifnull(qtrly_estabs, 0), 0) AS latest_estabs
        FROM market_panel
    )
    PIVOT (sum(latest_estabs) AS size, count(*) AS seen FOR qcew_industry_code IN ('23', '52', '54', '56', '62', '72'))
)
SELECT county_fips, ifnull(COLUMNS('^(..)_size$'), 0)::BIGINT AS "estabs_\1",
    list_sum([*COLUMNS('_size$')])::BIGINT AS total_target_estabs,
    COLUMNS('^(..)_seen$') AS "quarters_\1", least(*COLUMNS('_seen$')) AS min_observed_quarters
FROM wide
WHERE greatest(*COLUMNS('_seen$')) > 0
