-- Countable stored box scans per upper-cased login and day.
SELECT upper(username) AS username, day, count(*)::BIGINT AS n
FROM stored_box WHERE in_shift AND is_valid GROUP BY ALL
