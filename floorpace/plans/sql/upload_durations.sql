-- One row per upload, with the attempt that led to its first finish.
SELECT k.kind, k.file_name, k.loaded_at, st.uploaded_by AS loaded_by, coalesce(u.rows, 0)::BIGINT AS row_count, e.attempts, st.happened_at AS started_at,
       e.finished_at, datediff('microsecond', st.happened_at, e.finished_at) // 1000 AS duration_ms
FROM (SELECT kind, file_name, loaded_at FROM upload_summary UNION SELECT kind, file_name, loaded_at FROM upload_events) k
LEFT JOIN upload_summary u ON u.kind IS NOT DISTINCT FROM k.kind AND u.file_name IS NOT DISTINCT FROM k.file_name
  AND u.loaded_at IS NOT DISTINCT FROM k.loaded_at
LEFT JOIN LATERAL (
  SELECT count(*) FILTER (step = 'start') AS attempts, min(happened_at) FILTER (step = 'finish') AS finished_at
  FROM upload_events x WHERE x.kind IS NOT DISTINCT FROM k.kind AND x.file_name IS NOT DISTINCT FROM k.file_name
    AND x.loaded_at IS NOT DISTINCT FROM k.loaded_at) e ON true
LEFT JOIN upload_events st ON st.event_id = (
  SELECT arg_max(x.event_id, (x.happened_at, x.event_id)) FROM upload_events x
  WHERE x.kind IS NOT DISTINCT FROM k.kind AND x.file_name IS NOT DISTINCT FROM k.file_name
    AND x.loaded_at IS NOT DISTINCT FROM k.loaded_at AND x.step = 'start'
    AND (e.finished_at IS NULL OR x.happened_at <= e.finished_at))
