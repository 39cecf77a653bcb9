-- The worker master after the latest accept or reject decision of each pending worker.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY upper(username) ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM worker_changes WHERE action IN ('accept', 'reject')) WHERE rn = 1),
j AS (
  SELECT w.*, d.action AS act, d.name AS dname, d.role AS drole, d.equipment AS dequip, d.factor AS dfactor,
         w.status = 'pendiente' AND d.action = 'accept' AND d.name IS NOT NULL AND d.role IS NOT NULL AS acc,
         w.status = 'pendiente' AND d.action = 'reject' AS rej
  FROM workers w LEFT JOIN d ON upper(d.username) = upper(w.username))
SELECT username, tax_id,
       CASE WHEN acc THEN dname ELSE name END AS name,
       CASE WHEN acc THEN drole ELSE role END AS role,
       CASE WHEN acc THEN dequip ELSE equipment END AS equipment,
       CASE WHEN acc THEN coalesce(dfactor, factor) ELSE factor END AS factor,
       CASE WHEN acc THEN true WHEN rej THEN false ELSE legacy_active END AS legacy_active,
       CASE WHEN acc THEN 'activo' WHEN rej THEN 'inactivo' ELSE status END AS status
FROM j
