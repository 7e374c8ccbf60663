SELECT window_end, tag, rank, prev_rank,
    CASE WHEN prev_rank IS NULL THEN 'new' WHEN rank IS NULL THEN 'out'
        WHEN rank < prev_rank THEN 'up' WHEN rank > prev_rank THEN 'down' ELSE 'same' END AS move
FROM global_boards FULL JOIN (
    SELECT window_end + INTERVAL 5 SECOND AS window_end, tag, rank AS prev_rank FROM global_boards
) USING (window_end, tag)
