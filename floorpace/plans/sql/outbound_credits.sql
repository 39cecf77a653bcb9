-- Receiver credits of OUT lines, plus doubled forklift credits for the special client.
SELECT coalesce(a.u, upper(c.name)) AS username, c.day, c.credited_as, c.pallets
FROM (
  SELECT day, received_by AS name, 'receiver' AS credited_as,
         CASE WHEN upper(client) = 'EASY' THEN pallets::BIGINT * 2 ELSE pallets::BIGINT END AS pallets
  FROM shift_log WHERE day IS NOT NULL AND upper(flow) = 'OUT' AND received_by IS NOT NULL
  UNION ALL
  SELECT day, dispatched_by, 'dispatcher', pallets::BIGINT * 2
  FROM shift_log WHERE day IS NOT NULL AND upper(flow) = 'OUT' AND upper(client) = 'EASY'
    AND dispatched_by IS NOT NULL) c
LEFT JOIN log_aliases a ON upper(c.name) = a.k
