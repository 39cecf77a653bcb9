-- IN credits summed per login and day, zero when all pallets are NULL.
SELECT username, day, coalesce(sum(pallets), 0)::BIGINT AS pallets_in FROM inbound_credits GROUP BY ALL
