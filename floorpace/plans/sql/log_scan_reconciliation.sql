-- Typed pallets of the shift log beside distinct scanned labels, per day and client.
WITH typed AS (
  SELECT day, nullif(trim(upper(client)), '') AS who,
         coalesce(sum(pallets) FILTER (upper(trim(flow)) = 'OUT'), 0) AS typed_out,
         coalesce(sum(pallets) FILTER (upper(trim(flow)) = 'IN'), 0) AS typed_in,
         count(*) - count(DISTINCT {'a': flow, 'b': client, 'c': pallets, 'd': received_by, 'e': dispatched_by}) AS again
  FROM shift_log WHERE day IS NOT NULL AND upper(trim(flow)) IN ('IN', 'OUT') GROUP BY ALL
), scanned AS (
  SELECT moved_at::DATE AS day, nullif(trim(upper(owner)), '') AS who,
         count(DISTINCT lpn) FILTER (kind = 'dest') AS dests, count(DISTINCT lpn) FILTER (kind = 'box') AS boxes
  FROM (SELECT 'box' AS kind, moved_at, owner, lpn FROM box_scans
        UNION ALL SELECT 'dest', moved_at, owner, lpn FROM dest_scans) GROUP BY ALL
)
SELECT coalesce(t.day, s.day) AS day, coalesce(t.who, s.who) AS client, coalesce(typed_out, 0)::BIGINT AS log_out,
       coalesce(typed_in, 0)::BIGINT AS log_in, coalesce(again, 0)::BIGINT AS repeated_lines,
       coalesce(dests, 0)::BIGINT AS dest_labels, coalesce(boxes, 0)::BIGINT AS box_labels
FROM typed t FULL JOIN scanned s ON t.day = s.day AND coalesce(t.who, '') = coalesce(s.who, '')
