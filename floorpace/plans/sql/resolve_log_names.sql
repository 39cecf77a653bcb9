-- Each typed name with the login(s) it resolves to and the lines holding it.
WITH names AS (
  SELECT name, count(*)::BIGINT AS lines FROM (
    SELECT DISTINCT line_id, name FROM (
      SELECT row_number() OVER () AS line_id, received_by, dispatched_by FROM shift_log) s,
      LATERAL (SELECT unnest([received_by, dispatched_by]) AS name) n
    WHERE name IS NOT NULL) d
  GROUP BY name)
SELECT DISTINCT n.name, coalesce(a.u, upper(n.name)) AS resolved, a.u IS NOT NULL AS via_alias, n.lines
FROM names n LEFT JOIN log_aliases a ON upper(n.name) = a.k
