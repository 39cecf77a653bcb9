-- A worker's bonus-period total by source.
SELECT period_start, period_end, username, sum(box_moves)::BIGINT AS box_moves,
       sum(dest_moves)::BIGINT AS dest_moves, sum(pallets_out)::BIGINT AS pallets_out,
       sum(pallets_in)::BIGINT AS pallets_in, sum(total_moves)::BIGINT AS total_moves
FROM period_days GROUP BY ALL
