-- Valid moves by scan kind, ISO weekday and hour of day.
SELECT kind, isodow(day)::INT AS weekday, h AS hour, sum(n)::BIGINT AS moves, count(*)::BIGINT AS days,
       ((200 * sum(n) + count(*)) // (2 * count(*)) / 100)::DECIMAL(20,2) AS moves_per_day
FROM (
  SELECT kind, day, hour(moved_at)::INT AS h, count(*) AS n
  FROM (SELECT 'box' AS kind, day, moved_at, is_valid FROM stored_box
        UNION ALL SELECT 'dest', day, moved_at, is_valid FROM stored_dest)
  WHERE is_valid GROUP BY ALL)
GROUP BY ALL
