-- Valid stored scans at 19:00 or later per login and day.
SELECT upper(username) AS username, day,
       count(*) FILTER (WHERE kind = 'box')::BIGINT AS box,
       count(*) FILTER (WHERE kind = 'dest')::BIGINT AS dest,
       min(moved_at) AS first_at, max(moved_at) AS last_at
FROM (SELECT 'box' AS kind, username, moved_at, day, is_valid FROM stored_box
      UNION ALL SELECT 'dest', username, moved_at, day, is_valid FROM stored_dest)
WHERE is_valid AND hour(moved_at) >= 19
GROUP BY ALL
