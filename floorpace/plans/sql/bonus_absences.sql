-- Absences on work days for each active worker and bonus period.
WITH calendar AS (
  SELECT DISTINCT period_start, day FROM period_days WHERE effective_hours > 0
), grid AS (
  SELECT c.period_start, c.day, a.login, p.username IS NOT NULL AS here
  FROM calendar c CROSS JOIN (SELECT DISTINCT upper(username) AS login FROM workers WHERE status = 'activo') a
  LEFT JOIN (SELECT DISTINCT username, day FROM daily_productivity) p ON p.username = a.login AND p.day = c.day
), runs AS (
  -- Successive days without a row share the number of days present before them.
  SELECT *, count(*) FILTER (here) OVER (PARTITION BY period_start, login ORDER BY day) AS run FROM grid
), sizes AS (
  SELECT period_start, login, run, count(*) FILTER (NOT here) AS n FROM runs GROUP BY ALL
)
SELECT g.period_start, g.login AS username, count(*)::BIGINT AS work_days, (count(*) FILTER (here))::BIGINT AS days_present,
       (count(*) FILTER (NOT here))::BIGINT AS days_absent,
       (SELECT max(n) FROM sizes s WHERE s.period_start = g.period_start AND s.login = g.login)::BIGINT AS longest_absence,
       max(g.day) FILTER (here) AS last_present
FROM grid g GROUP BY g.period_start, g.login
