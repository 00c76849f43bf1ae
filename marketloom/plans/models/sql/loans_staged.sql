-- Dated loans with tidy text, state, sector, quarter and match flags.
WITH states AS (SELECT DISTINCT * FROM ref_state),
tidy AS (
    SELECT source_file_name, loaded_at, approval_date, fiscal_year, jobs_supported, COLUMNS('_amount$'),
        nullif(trim(COLUMNS('^(program|(loan|borrower|lender)_name|.*_(city|zip|county|clean|fips|code|description))$'),
            ' '), '') AS "\0",
        nullif(upper(trim(COLUMNS('^.*_state$'), ' ')), '') AS "\0"
    FROM loans_raw
    WHERE approval_date IS NOT NULL
),
coded AS (
    SELECT * REPLACE (
        coalesce(
            tidy.state_fips,
            county_fips[1:2],
            (SELECT min(s.state_fips) FROM states s WHERE project_state IN (s.state_abbr, upper(s.state_name))),
            (SELECT min(s.state_fips) FROM states s WHERE borrower_state IN (s.state_abbr, upper(s.state_name)))
        ) AS state_fips,
        coalesce(
            qcew_industry_code,
            nullif(regexp_replace(regexp_replace(naics_code, '[^0-9]', '', 'g')[1:2], '4[45]', '44_45'), '')
        ) AS qcew_industry_code)
    FROM tidy
)
SELECT source_file_name, loaded_at, program, loan_name, borrower_name, borrower_city, borrower_state, borrower_zip,
    borrower_county, project_county, project_state, project_county_clean, state_fips, state_abbr, state_name,
    county_fips, naics_code, naics_description, qcew_industry_code, sector_code, sector_name, is_core_target,
    approval_date, year(approval_date)::INT AS year, quarter(approval_date)::INT AS quarter,
    (4 * year(approval_date) + quarter(approval_date))::INT AS period_id, fiscal_year,
    gross_approval_amount, initial_approval_amount, current_approval_amount,
    lender_name, lender_city, lender_state, jobs_supported,
    state_fips IS NOT NULL AS has_state_fips, county_fips IS NOT NULL AS has_county_fips,
    (county_fips[1:2] = state_fips) IS TRUE AS county_state_fips_match, sector_code IS NOT NULL AS has_sector_mapping
FROM coded
LEFT JOIN states USING (state_fips)
LEFT JOIN (SELECT DISTINCT * FROM ref_sector) USING (qcew_industry_code)
