SELECT window_end, CASE WHEN tag IS NULL THEN 'blank' ELSE 'board' END AS outcome,
    coalesce(rank, 0) AS rank, tag, cnt
FROM slides LEFT JOIN global_boards USING (window_end)
WHERE window_end < ALL (SELECT stop_at FROM idle_stop)
UNION ALL SELECT stop_at, 'stop', 0, NULL, NULL FROM idle_stop JOIN slides ON window_end = stop_at
