-- The usable loans once all ranged sectors are folded.
-- uses: loans_staged
WITH folded AS (
    SELECT * EXCLUDE (sector_code, sector_name, is_core_target) REPLACE (
        CASE WHEN qcew_industry_code IN ('31', '32', '33') THEN '31_33'
            WHEN qcew_industry_code IN ('44', '45') THEN '44_45'
            WHEN qcew_industry_code IN ('48', '49') THEN '48_49'
            ELSE qcew_industry_code END AS qcew_industry_code)
    FROM loans_staged
    WHERE county_state_fips_match
)
SELECT *, ifnull(gross_approval_amount, 0) AS gross
FROM folded JOIN (SELECT DISTINCT * FROM ref_sector) USING (qcew_industry_code)
