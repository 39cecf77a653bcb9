-- Distinct upper-cased scanning logins per scan table, skipping ''.
SELECT DISTINCT upper(username) AS username, 'historial_cajas' AS origin FROM box_scans WHERE username <> ''
UNION
SELECT DISTINCT upper(username), 'historial_destino' FROM dest_scans WHERE username <> ''
