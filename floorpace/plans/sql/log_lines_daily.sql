-- IN and OUT shift-log lines per day.
SELECT day, count(*)::BIGINT AS lines FROM shift_log
WHERE day IS NOT NULL AND upper(flow) IN ('IN', 'OUT') GROUP BY day
