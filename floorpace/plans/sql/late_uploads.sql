-- Uploads more than seven days after the last day they cover.
SELECT kind, file_name, loaded_at, first_day, last_day,
       (loaded_at::DATE - last_day)::INT AS lag_days, rows
FROM upload_summary WHERE (loaded_at::DATE - last_day) > 7
