-- OUT credits summed per login and day.
SELECT username, day, sum(pallets)::BIGINT AS pallets_out FROM outbound_credits GROUP BY ALL
