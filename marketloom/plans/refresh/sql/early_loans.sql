-- The loans that were loaded before 2026.
FROM main.loans_raw WHERE ifnull(year(loaded_at), 0) < 2026
