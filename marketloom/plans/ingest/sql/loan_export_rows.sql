-- The export lines that are no wider than their header, by column name.
WITH split AS (
    SELECT file_name, string_split(regexp_replace(lower(header), '[^a-z0-9,]', '', 'g'), ',') AS names,
        [if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x)
            FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM loan_source_lines
    WHERE line <> ''
),
-- Each value is wrapped in a list, so that a present name wins even where its field is null.
named AS (
    SELECT file_name,
        map(names, [[if(x IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan'), NULL, x)]
            FOR x IN list_resize(fields, len(names))]) AS f
    FROM split
    WHERE len(fields) <= len(names)
)
SELECT file_name, f['program'][1] AS program,
    coalesce(f['loanname'], f['borrname'], f['borrowername'])[1] AS loan_name,
    coalesce(f['borrname'], f['borrowername'])[1] AS borrower_name,
    coalesce(f['borrcity'], f['borrowercity'])[1] AS borrower_city,
    coalesce(f['borrstate'], f['borrowerstate'])[1] AS borrower_state,
    coalesce(f['borrzip'], f['borrowerzip'])[1] AS borrower_zip,
    coalesce(f['borrcounty'], f['borrowercounty'])[1] AS borrower_county,
    coalesce(f['naicscode'], f['naics'])[1] AS naics_code,
    f['naicsdescription'][1] AS naics_description, f['approvaldate'][1] AS approval_date,
    coalesce(f['approvalfiscalyear'], f['fiscalyear'])[1] AS fiscal_year,
    coalesce(f['grossapproval'], f['grossapprovalamount'])[1] AS gross_approval_amount,
    f['initialapprovalamount'][1] AS initial_approval_amount, f['currentapprovalamount'][1] AS current_approval_amount,
    coalesce(f['bankname'], f['lendername'])[1] AS lender_name,
    coalesce(f['bankcity'], f['lendercity'])[1] AS lender_city,
    coalesce(f['bankstate'], f['lenderstate'])[1] AS lender_state,
    f['jobssupported'][1] AS jobs_supported, f['projectcounty'][1] AS project_county,
    f['projectstate'][1] AS project_state
FROM named
