-- Bonus totals and ranks under each reading of the rules, every scenario computed by itself.
WITH late AS (
  SELECT upper(username) AS username, day, count(*) AS n
  FROM (SELECT username, day FROM stored_box WHERE is_valid AND NOT in_shift
        UNION ALL SELECT username, day FROM stored_dest WHERE is_valid AND NOT in_shift) GROUP BY ALL),
easy AS (
  SELECT coalesce(a.u, upper(s.dispatched_by)) AS username, s.day, sum(s.pallets) AS n
  FROM shift_log s LEFT JOIN log_aliases a ON upper(s.dispatched_by) = a.k
  WHERE upper(s.flow) = 'IN' AND upper(s.client) = 'EASY' GROUP BY ALL),
late_days AS (
  SELECT late.username, late.day, late.n FROM late JOIN workers w ON upper(w.username) = late.username AND w.status = 'activo'
  LEFT JOIN work_schedule ON weekday = isodow(late.day)),
figures AS (
  SELECT 'as_is' AS scenario, username, day, total_moves::DECIMAL(20,2) AS moves FROM daily_productivity
  UNION ALL SELECT 'factor', username, day, total_moves * coalesce(factor, 1) FROM daily_productivity
  UNION ALL SELECT 'easy_in', username, day, total_moves + coalesce(n, 0) FROM daily_productivity LEFT JOIN easy USING (username, day)
  UNION ALL SELECT 'late_scans', username, day, total_moves FROM daily_productivity
  UNION ALL SELECT 'late_scans', username, day, n FROM late_days),
totals AS (
  SELECT scenario, (date_trunc('month', day - 15) + INTERVAL 15 DAY)::DATE AS period_start, username, sum(moves)::DECIMAL(20,2) AS total_moves
  FROM figures GROUP BY ALL),
ranks AS (SELECT *, rank() OVER (PARTITION BY scenario, period_start ORDER BY total_moves DESC)::INT AS rank FROM totals)
SELECT r.*, (a.rank - r.rank)::INT AS rank_gain
FROM ranks r LEFT JOIN ranks a ON a.scenario = 'as_is' AND a.period_start = r.period_start AND a.username = r.username
