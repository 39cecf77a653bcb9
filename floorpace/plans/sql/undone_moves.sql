-- Moves that return a label to where its previous move took it from.
WITH steps AS (
  SELECT *, (date_trunc('month', day - 15) + INTERVAL 15 DAY)::DATE AS period_start,
         lag(from_loc) OVER label AS origin, lag(username) OVER label AS taken_by, lag(moved_at) OVER label AS taken_at
  FROM countable_moves WINDOW label AS (PARTITION BY kind, lpn ORDER BY moved_at, loaded_at, file_name, line_no))
SELECT kind, file_name, line_no, loaded_at, lpn, to_loc AS location, period_start, taken_by, taken_at,
       username AS returned_by, moved_at AS returned_at
FROM steps WHERE to_loc = origin AND (date_trunc('month', taken_at::DATE - 15) + INTERVAL 15 DAY)::DATE = period_start
