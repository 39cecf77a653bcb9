-- The worker master after the latest insert, update or delete edit per login.
WITH e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY upper(username) ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM worker_changes WHERE action IN ('insert', 'update', 'delete')) WHERE rn = 1),
j AS (
  SELECT w.*, e.action AS act, e.name AS ename, e.role AS erole, e.equipment AS eequip, e.factor AS efactor,
         EXISTS (SELECT 1 FROM name_aliases a WHERE a.username = w.username) AS aliased
  FROM workers w LEFT JOIN e ON upper(e.username) = upper(w.username))
SELECT username, tax_id,
       CASE WHEN act = 'update' THEN ename ELSE name END AS name,
       CASE WHEN act = 'update' THEN erole ELSE role END AS role,
       CASE WHEN act = 'update' THEN eequip ELSE equipment END AS equipment,
       CASE WHEN act = 'update' THEN efactor ELSE factor END AS factor,
       legacy_active, status
FROM j WHERE act IS NULL OR act <> 'delete' OR aliased
UNION ALL
SELECT username, NULL, name, role, equipment, coalesce(factor, 1.00)::DECIMAL(3,2), true, 'activo'
FROM e WHERE action = 'insert' AND upper(username) NOT IN (SELECT upper(username) FROM workers)
