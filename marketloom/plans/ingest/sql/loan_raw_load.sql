-- The loan files of the load folder, typed by position.
-- uses: load_folder_fields
SELECT
    f[1].text AS source_file_name, f[2].moment AS loaded_at, f[3].text AS program, f[4].text AS loan_name,
    f[5].text AS borrower_name, f[6].text AS borrower_city, f[7].text AS borrower_state, f[8].text AS borrower_zip,
    f[9].text AS borrower_county, f[10].text AS naics_code, f[11].text AS naics_description,
    f[12].day AS approval_date, f[13].whole AS fiscal_year, f[14].money AS gross_approval_amount,
    f[15].money AS initial_approval_amount, f[16].money AS current_approval_amount, f[17].text AS lender_name,
    f[18].text AS lender_city, f[19].text AS lender_state, f[20].whole AS jobs_supported,
    f[21].text AS project_county, f[22].text AS project_state, f[23].text AS project_county_clean,
    f[24].text AS state_fips, f[25].text AS county_fips, f[26].text AS qcew_industry_code
FROM load_folder_fields
WHERE is_loan
