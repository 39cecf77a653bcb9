-- IN lines credited to the resolved forklift driver, pallets never doubled.
SELECT coalesce(a.u, upper(s.dispatched_by)) AS username, s.day, s.pallets::BIGINT AS pallets
FROM shift_log s LEFT JOIN log_aliases a ON upper(s.dispatched_by) = a.k
WHERE s.day IS NOT NULL AND upper(s.flow) = 'IN' AND s.dispatched_by IS NOT NULL
