-- Findings of every audit rule.
SELECT 'workers' AS table_name, 'bad_status' AS rule, username AS row_key, count(*)::BIGINT AS n, 'error' AS severity
FROM workers WHERE status IS NULL OR status NOT IN ('activo', 'pendiente', 'inactivo') GROUP BY username
UNION ALL
SELECT 'workers', 'duplicate_login', upper(username), count(*), 'error' FROM workers GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'workers', 'duplicate_tax_id', tax_id, count(*), 'error' FROM workers WHERE tax_id IS NOT NULL
GROUP BY tax_id HAVING count(*) > 1
UNION ALL
SELECT 'name_aliases', 'alias_case_collision', upper(alias), count(*), 'error' FROM name_aliases
GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'name_aliases', 'dangling_alias', alias, count(*), 'error' FROM name_aliases
WHERE username NOT IN (SELECT username FROM workers) GROUP BY alias
UNION ALL
SELECT 'work_schedule', 'duplicate_weekday', weekday::VARCHAR, count(*), 'error' FROM work_schedule
GROUP BY weekday HAVING count(*) > 1
UNION ALL
SELECT 'work_schedule', 'bad_weekday', weekday::VARCHAR, count(*), 'error' FROM work_schedule
WHERE weekday IS NULL OR weekday NOT BETWEEN 1 AND 7 GROUP BY weekday
UNION ALL
SELECT 'work_schedule', 'missing_weekday', d::VARCHAR, 0, 'warning' FROM range(1, 8) t(d)
WHERE d NOT IN (SELECT weekday FROM work_schedule WHERE weekday IS NOT NULL)
UNION ALL
SELECT 'review_edits', 'bad_month', edit_id::VARCHAR, 1, 'error' FROM review_edits
WHERE month IS NULL OR month NOT BETWEEN 1 AND 12
UNION ALL
SELECT 'review_edits', 'unknown_staff', edit_id::VARCHAR, 1, 'error' FROM review_edits
WHERE staff_id NOT IN (SELECT staff_id FROM staff)
UNION ALL
SELECT 'shift_log', 'null_day', '*', count(*), 'error' FROM shift_log WHERE day IS NULL HAVING count(*) > 0
