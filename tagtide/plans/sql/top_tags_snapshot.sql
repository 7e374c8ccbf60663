SELECT window_end, rank, tag, cnt, cnt / total AS share
FROM global_boards JOIN (
    SELECT window_end, count(*) AS total FROM window_uses
    GROUP BY window_end ORDER BY total DESC, window_end LIMIT 1
) USING (window_end)
