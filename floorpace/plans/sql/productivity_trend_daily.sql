-- Team-wide daily series.
SELECT *, CASE WHEN effective_hours > 0 THEN (sign(total_moves) * ((20000 * abs(total_moves) + (effective_hours * 100)::BIGINT) // (2 * (effective_hours * 100)::BIGINT)) / 100)::DECIMAL(8,2) ELSE 0::DECIMAL(8,2) END AS moves_per_hour FROM (
  SELECT day, count(*)::BIGINT AS workers, sum(total_moves)::BIGINT AS total_moves,
         sum(effective_hours)::DECIMAL(15,2) AS effective_hours
  FROM daily_productivity GROUP BY ALL)
