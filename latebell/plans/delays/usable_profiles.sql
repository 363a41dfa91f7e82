-- The settings profiles with a usable window size and separator.
SELECT *, TRY_CAST(coalesce(win_hours, win_days) AS SMALLINT)::INT * IF(win_hours IS NULL, 24, 1) AS window_hours,
       IF(window_hours % 24 = 0, 10, 19) AS label_length
FROM report_settings
WHERE regexp_full_match(coalesce(win_hours, win_days), '\d{1,4}') AND window_hours > 0 AND csv_sep != ''
