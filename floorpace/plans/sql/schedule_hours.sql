-- Schedule rows with effective hours rounded half away from zero.
SELECT weekday, day_name, shift_hours, efficiency,
       round(shift_hours * efficiency, 2)::DECIMAL(5,2) AS effective_hours
FROM work_schedule
