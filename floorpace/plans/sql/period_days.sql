-- Daily rows with their bonus period (16th to the next month's 15th).
SELECT *, (period_start + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS period_end FROM (
  SELECT *, CASE WHEN day(day) >= 16 THEN make_date(year(day), month(day), 16)
                 ELSE (make_date(year(day), month(day), 16) - INTERVAL 1 MONTH)::DATE END AS period_start
  FROM daily_productivity)
