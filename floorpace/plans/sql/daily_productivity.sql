-- Every credit is one labelled amount; a single grouping sums the labels per worker and day.
WITH credits AS (
  SELECT username, day, 'box' AS label, n AS amount FROM box_moves_daily
  UNION ALL SELECT username, day, 'dest', n FROM dest_moves_daily
  UNION ALL SELECT username, day, 'out', pallets_out FROM pallets_out_daily
  UNION ALL SELECT username, day, 'in', pallets_in FROM pallets_in_daily),
days AS (
  SELECT username, day,
         coalesce(sum(amount) FILTER (label = 'box'), 0)::BIGINT AS box_moves,
         coalesce(sum(amount) FILTER (label = 'dest'), 0)::BIGINT AS dest_moves,
         coalesce(sum(amount) FILTER (label = 'out'), 0)::BIGINT AS pallets_out,
         coalesce(sum(amount) FILTER (label = 'in'), 0)::BIGINT AS pallets_in,
         coalesce(sum(amount), 0)::BIGINT AS total_moves
  FROM credits GROUP BY ALL),
timed AS (
  SELECT days.*, (round(shift_hours * efficiency, 2) * 100)::BIGINT AS hundredths,
         round(shift_hours * efficiency, 2)::DECIMAL(5,2) AS effective_hours
  FROM days LEFT JOIN work_schedule ON weekday = isodow(day))
SELECT timed.username, name, role, equipment, factor, day, isodow(day)::INT AS weekday, week(day)::INT AS week,
       month(day)::INT AS month, year(day)::INT AS year, box_moves, dest_moves, pallets_out, pallets_in, total_moves,
       effective_hours,
       -- Half-up to two places in whole numbers, away from zero.
       CASE WHEN hundredths > 0
            THEN (sign(total_moves) * ((20000 * abs(total_moves) + hundredths) // (2 * hundredths)) / 100)::DECIMAL(8,2)
            ELSE 0::DECIMAL(8,2) END AS moves_per_hour
FROM timed JOIN workers ON upper(workers.username) = timed.username AND status = 'activo'
