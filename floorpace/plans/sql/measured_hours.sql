-- Time between each active worker's scans of a day, without gaps of over an hour.
WITH scans AS (
  SELECT upper(username) AS username, day, moved_at FROM stored_box WHERE in_shift
  UNION ALL SELECT upper(username), day, moved_at FROM stored_dest WHERE in_shift),
gaps AS (
  SELECT *, date_diff('microsecond', lag(moved_at) OVER (PARTITION BY username, day ORDER BY moved_at), moved_at) AS gap FROM scans),
days AS (
  SELECT username, day, count(*) AS scans, min(moved_at) AS first_at, max(moved_at) AS last_at,
         count(*) FILTER (gap > 3600000000) AS pauses, coalesce(sum(gap) FILTER (gap > 3600000000), 0)::BIGINT AS paused,
         coalesce(sum(gap) FILTER (gap <= 3600000000), 0)::BIGINT AS worked
  FROM gaps WHERE username IN (SELECT upper(username) FROM workers WHERE status = 'activo') GROUP BY ALL)
SELECT username, day, scans, first_at, last_at, pauses,
       (((paused + 18000000) // 36000000) / 100)::DECIMAL(5,2) AS pause_hours,
       (((worked + 18000000) // 36000000) / 100)::DECIMAL(5,2) AS worked_hours,
       (SELECT max(effective_hours) FROM schedule_hours WHERE weekday = isodow(day)) AS planned_hours
FROM days
