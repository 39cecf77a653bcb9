-- Each worker's days rolled into ISO weeks starting Monday.
SELECT *, CASE WHEN effective_hours > 0 THEN (sign(total_moves) * ((20000 * abs(total_moves) + (effective_hours * 100)::BIGINT) // (2 * (effective_hours * 100)::BIGINT)) / 100)::DECIMAL(8,2) ELSE 0::DECIMAL(8,2) END AS moves_per_hour FROM (
  SELECT username, date_trunc('week', day)::DATE AS week_start, count(*)::BIGINT AS days,
         sum(box_moves)::BIGINT AS box_moves, sum(dest_moves)::BIGINT AS dest_moves,
         sum(pallets_out)::BIGINT AS pallets_out, sum(pallets_in)::BIGINT AS pallets_in,
         sum(total_moves)::BIGINT AS total_moves, sum(effective_hours)::DECIMAL(15,2) AS effective_hours
  FROM daily_productivity GROUP BY ALL)
