-- Loans per combination of match flags.
-- uses: loans_staged
SELECT COLUMNS('^has_|_match$'), count(*) AS row_count FROM loans_staged GROUP BY ALL
