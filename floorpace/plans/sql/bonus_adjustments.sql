-- Each bonus period's ranking from the scans stored when it was closed, beside that from all scans.
WITH stored AS (SELECT username, moved_at, loaded_at, in_shift, is_valid, day, 1 AS n FROM stored_box
                UNION ALL SELECT username, moved_at, loaded_at, in_shift, is_valid, day, 1 FROM stored_dest),
credits AS (
  SELECT upper(username) AS username, day, loaded_at, n FROM stored WHERE in_shift AND is_valid
  UNION ALL SELECT username, day, NULL, pallets_out FROM pallets_out_daily
  UNION ALL SELECT username, day, NULL, pallets_in FROM pallets_in_daily),
dated AS (
  SELECT *, CASE WHEN day(day) >= 16 THEN make_date(year(day), month(day), 16)
                 ELSE (make_date(year(day), month(day), 16) - INTERVAL 1 MONTH)::DATE END AS period_start FROM credits),
kept AS (
  SELECT d.*, loaded_at IS NULL OR loaded_at < period_start + INTERVAL 1 MONTH + INTERVAL 5 DAY AS in_time
  FROM dated d JOIN workers w ON upper(w.username) = d.username AND status = 'activo'
  LEFT JOIN work_schedule ON weekday = isodow(day)),
closed AS (SELECT period_start, username, coalesce(sum(n), 0) AS moves FROM kept WHERE in_time GROUP BY ALL),
present AS (SELECT period_start, username, coalesce(sum(n), 0) AS moves FROM kept GROUP BY ALL),
c AS (SELECT *, rank() OVER (PARTITION BY period_start ORDER BY moves DESC) AS rank, sum(moves) OVER (PARTITION BY period_start) AS every FROM closed),
p AS (SELECT *, rank() OVER (PARTITION BY period_start ORDER BY moves DESC) AS rank, sum(moves) OVER (PARTITION BY period_start) AS every FROM present),
pot AS (SELECT make_date(year, month, 16) AS period_start, pool::DECIMAL(18,6) * (1 - least(coalesce((SELECT sum(share) FROM staff WHERE active), 0), 1)) AS pot
        FROM pools WHERE month BETWEEN 1 AND 12),
paid AS (
  SELECT p.period_start, p.username, coalesce(c.moves, 0)::BIGINT AS closed_moves, p.moves::BIGINT AS present_moves,
         c.rank::INT AS closed_rank, p.rank::INT AS present_rank,
         CASE WHEN pot IS NOT NULL THEN coalesce(round((pot * c.moves / nullif(c.every, 0))::DECIMAL(30,10), 2), 0) END::DECIMAL(14,2) AS closed_payout,
         CASE WHEN pot IS NOT NULL THEN coalesce(round((pot * p.moves / nullif(p.every, 0))::DECIMAL(30,10), 2), 0) END::DECIMAL(14,2) AS present_payout
  FROM p LEFT JOIN c USING (period_start, username) LEFT JOIN pot USING (period_start))
SELECT *, (present_payout - closed_payout)::DECIMAL(14,2) AS adjustment FROM paid
