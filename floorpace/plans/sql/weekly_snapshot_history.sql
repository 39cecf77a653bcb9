-- The weekly figures of each upload date, from the scans stored and the days begun by then.
WITH loads AS (SELECT loaded_at::DATE AS r, date_trunc('week', moved_at)::DATE AS week_start FROM box_scans
               UNION SELECT loaded_at::DATE, date_trunc('week', moved_at)::DATE FROM dest_scans),
credits AS (
  SELECT upper(username) AS username, day, loaded_at::DATE AS loaded, 1 AS box, 0 AS dest, 0 AS pout, 0 AS pin FROM stored_box WHERE in_shift AND is_valid
  UNION ALL SELECT upper(username), day, loaded_at::DATE, 0, 1, 0, 0 FROM stored_dest WHERE in_shift AND is_valid
  UNION ALL SELECT username, day, DATE '1900-01-01', 0, 0, pallets_out, 0 FROM pallets_out_daily
  UNION ALL SELECT username, day, DATE '1900-01-01', 0, 0, 0, pallets_in FROM pallets_in_daily),
days AS (
  SELECT r, username, day, week_start, coalesce(sum(box), 0) AS box, coalesce(sum(dest), 0) AS dest, coalesce(sum(pout), 0) AS pout, coalesce(sum(pin), 0) AS pin
  FROM loads JOIN credits ON week_start = date_trunc('week', day) AND loaded <= r AND day <= r GROUP BY ALL),
weeks AS (
  SELECT r AS refreshed_on, d.username, week_start, count(*)::BIGINT AS days, sum(box)::BIGINT AS box_moves, sum(dest)::BIGINT AS dest_moves,
         sum(pout)::BIGINT AS pallets_out, sum(pin)::BIGINT AS pallets_in, sum(box + dest + pout + pin)::BIGINT AS total_moves,
         sum(round(shift_hours * efficiency, 2)::DECIMAL(5,2))::DECIMAL(15,2) AS effective_hours
  FROM days d JOIN workers w ON upper(w.username) = d.username AND status = 'activo' LEFT JOIN work_schedule ON weekday = isodow(day)
  GROUP BY ALL)
SELECT *, CASE WHEN effective_hours > 0 THEN (sign(total_moves) * ((20000 * abs(total_moves) + (effective_hours * 100)::BIGINT)
                 // (2 * (effective_hours * 100)::BIGINT)) / 100)::DECIMAL(8,2) ELSE 0::DECIMAL(8,2) END AS moves_per_hour,
       lag(total_moves) OVER w AS previous_moves, total_moves - lag(total_moves) OVER w AS change
FROM weeks WINDOW w AS (PARTITION BY username, week_start ORDER BY refreshed_on)
