-- Scanning logins unknown to the worker master, with their first origin.
SELECT username, min(origin) AS origin FROM distinct_scanners
WHERE username NOT IN (SELECT upper(username) FROM workers)
GROUP BY username
