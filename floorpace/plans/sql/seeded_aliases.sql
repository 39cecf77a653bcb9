-- Aliases plus seeds from active workers' names that are not aliases yet.
WITH seeds AS (
  SELECT upper(trim(regexp_replace(name, ' +', ' ', 'g'), ' ')) AS alias, min(username) AS username
  FROM workers WHERE status = 'activo' AND name IS NOT NULL GROUP BY 1)
SELECT alias, username FROM name_aliases
UNION ALL
SELECT alias, username FROM seeds WHERE alias NOT IN (SELECT alias FROM name_aliases)
