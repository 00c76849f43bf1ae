-- The loans of the target sectors, typed.
-- uses: placed_export_rows
WITH texts AS (
    SELECT *, regexp_replace(naics_code, '[^0-9]', '', 'g') AS digits, trim(approval_date, E' \t') AS day,
        [trim(regexp_replace(regexp_replace(if(trim(x, E' \t') <> '', x, gross_approval_amount), '[$,]', '', 'g'),
                '\((.*)\)', '-\1'), E' \t')
            FOR x IN [gross_approval_amount, initial_approval_amount, current_approval_amount]] AS amount_texts,
        [try_cast(regexp_extract(x, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(18, 2))
            FOR x IN amount_texts] AS amounts,
        [try_cast(regexp_extract(replace(x, ',', ''), '^\s*([+-]?\d+)(\.0*)?\s*$', 1) AS BIGINT)
            FOR x IN [fiscal_year, jobs_supported]] AS counts
    FROM placed_export_rows
)
SELECT file_name AS source_file_name, program, loan_name, COLUMNS('^borrower_'), digits AS naics_code,
    naics_description,
    CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
        THEN try_strptime(day, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS approval_date,
    counts[1] AS fiscal_year, amounts[1] AS gross_approval_amount, amounts[2] AS initial_approval_amount,
    amounts[3] AS current_approval_amount, COLUMNS('^lender_'), counts[2] AS jobs_supported,
    project_county, project_state, project_county_clean, state_fips, county_fips, digits[1:2] AS qcew_industry_code
FROM texts
WHERE digits[1:2] IN ('23', '52', '54', '56', '62', '72')
