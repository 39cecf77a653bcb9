-- Worker-days with moves but no positive effective hours.
SELECT username, day, weekday, total_moves, effective_hours FROM daily_productivity
WHERE total_moves > 0 AND (effective_hours IS NULL OR effective_hours <= 0)
