-- The twenty text columns of the loan exports.
-- uses: loan_export_rows
SELECT * EXCLUDE (file_name) FROM loan_export_rows
