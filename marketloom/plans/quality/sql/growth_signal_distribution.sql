-- Rows per growth signal.
-- uses: growth_panel
SELECT growth_signal_flag, count(*) AS row_count FROM growth_panel GROUP BY ALL
