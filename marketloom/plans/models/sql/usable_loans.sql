-- The loans that can be placed in a market.
-- uses: loans_staged
SELECT *, ifnull(gross_approval_amount, 0) AS gross
FROM loans_staged
WHERE has_state_fips AND has_county_fips AND county_state_fips_match AND has_sector_mapping
