-- Every login-day with a scan count or a log credit.
SELECT username, day FROM box_moves_daily
UNION SELECT username, day FROM dest_moves_daily
UNION SELECT username, day FROM pallets_out_daily
UNION SELECT username, day FROM pallets_in_daily
