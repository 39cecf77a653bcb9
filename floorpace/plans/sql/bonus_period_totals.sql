-- Moves and days per worker and bonus period.
SELECT period_start, period_end, username, count(*)::BIGINT AS days, sum(total_moves)::BIGINT AS total_moves
FROM period_days GROUP BY ALL
