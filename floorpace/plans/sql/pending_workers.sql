-- Pending workers with their count on every row.
SELECT username, name, (SELECT count(*) FROM workers WHERE status = 'pendiente')::BIGINT AS pending_count
FROM workers WHERE status = 'pendiente'
