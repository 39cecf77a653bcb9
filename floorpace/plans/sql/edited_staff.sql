-- The staff master after the latest change per staff id.
WITH c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY staff_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM staff_changes) WHERE rn = 1)
SELECT s.staff_id, s.tax_id,
       CASE WHEN c.action = 'update' THEN coalesce(c.name, s.name) ELSE s.name END AS name,
       CASE WHEN c.action = 'update' THEN coalesce(c.business_unit, s.business_unit) ELSE s.business_unit END AS business_unit,
       CASE WHEN c.action = 'update' THEN coalesce(c.cost_center, s.cost_center) ELSE s.cost_center END AS cost_center,
       CASE WHEN c.action = 'update' THEN coalesce(c.role, s.role) ELSE s.role END AS role,
       CASE WHEN c.action = 'update' THEN coalesce(c.share, s.share) ELSE s.share END AS share,
       CASE WHEN c.action = 'update' THEN coalesce(c.active, s.active) ELSE s.active END AS active
FROM staff s LEFT JOIN c ON c.staff_id = s.staff_id
WHERE c.action IS NULL OR c.action <> 'delete'
UNION ALL
SELECT staff_id, NULL, name, business_unit, cost_center, role, coalesce(share, 0), coalesce(active, true)
FROM c WHERE action = 'insert' AND name IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff)
