-- Workers ranked by moves within each bonus period; ties share a rank.
SELECT t.period_start, t.period_end, t.username, w.name, t.total_moves, t.days,
       rank() OVER (PARTITION BY t.period_start ORDER BY t.total_moves DESC)::INT AS rank
FROM bonus_period_totals t LEFT JOIN workers w ON upper(w.username) = t.username
