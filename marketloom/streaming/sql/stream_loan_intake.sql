-- Once all lines have arrived, the stream has prepared what the batch job does.
-- uses: loan_source_prepare
FROM loan_source_prepare
