-- Stored scans that are not real moves, by kind, day and first reason.
SELECT kind, day, reason, count(*)::BIGINT AS n FROM (
  SELECT kind, day, CASE WHEN from_loc IS NULL OR to_loc IS NULL THEN 'null_location'
                         WHEN from_loc = '0' THEN 'from_zero'
                         WHEN from_loc = to_loc THEN 'same_location' END AS reason
  FROM (SELECT 'box' AS kind, * EXCLUDE (qa_mark) FROM stored_box UNION ALL SELECT 'dest', * FROM stored_dest)
  WHERE NOT is_valid)
GROUP BY ALL
