-- Counties of the latest quarter by size, with cumulative shares.
-- uses: market_panel
WITH counties AS (
    SELECT county_fips, sum(ifnull(qtrly_estabs, 0))::BIGINT AS establishments,
        fsum(avg_monthly_employment) AS employment, sum(ifnull(total_qtrly_wages, 0))::BIGINT AS wages,
        count(DISTINCT qcew_industry_code) AS sectors
    FROM market_panel WHERE period_id = (SELECT max(period_id) FROM market_panel) GROUP BY ALL
)
SELECT (row_number() OVER by_size)::INT AS list_position, *,
    establishments / nullif(sum(establishments) OVER (), 0) AS establishment_share,
    sum(establishments) OVER by_size / nullif(sum(establishments) OVER (), 0) AS cumulative_establishment_share
FROM counties
WINDOW by_size AS (ORDER BY establishments DESC, county_fips)
