-- Log credits that reach no active worker, per credited login.
WITH c AS (
  SELECT username, day, pallets FROM outbound_credits
  UNION ALL SELECT username, day, pallets FROM inbound_credits)
SELECT username, count(*)::BIGINT AS credits, sum(coalesce(pallets, 0))::BIGINT AS pallets,
       min(day) AS first_day, max(day) AS last_day,
       username IN (SELECT upper(username) FROM workers) AS known
FROM c WHERE username NOT IN (SELECT upper(username) FROM workers WHERE status = 'activo')
GROUP BY username
