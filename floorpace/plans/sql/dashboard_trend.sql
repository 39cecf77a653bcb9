-- Daily trend with its log-line count and note.
SELECT t.day, t.workers, t.total_moves, t.effective_hours, t.moves_per_hour,
       coalesce(l.lines, 0)::BIGINT AS log_lines, n.note
FROM productivity_trend_daily t
LEFT JOIN log_lines_daily l ON l.day = t.day
LEFT JOIN day_notes n ON n.day = t.day
