-- One row per upload: rows and days covered.
SELECT kind, file_name, loaded_at, count(*)::BIGINT AS rows,
       min(moved_at::DATE) AS first_day, max(moved_at::DATE) AS last_day
FROM (SELECT 'box' AS kind, file_name, loaded_at, moved_at FROM box_scans
      UNION ALL SELECT 'dest', file_name, loaded_at, moved_at FROM dest_scans)
GROUP BY ALL
