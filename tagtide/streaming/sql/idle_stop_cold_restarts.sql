WITH RECURSIVE messages AS (
    SELECT window_end, max(received_at) AS last_tagged
    FROM slides LEFT JOIN window_uses USING (window_end)
    WHERE window_end <= (SELECT last_pane FROM feed) GROUP BY window_end
),
starts (run_no, started_at) AS (
    SELECT 1, first_pane - INTERVAL 5 SECOND FROM feed
    UNION ALL
    SELECT run_no + 1, min(window_end, 4)[4] + INTERVAL 5 SECOND
    FROM starts JOIN messages ON window_end > started_at
    WHERE last_tagged IS NULL OR last_tagged < started_at
    GROUP BY run_no HAVING count(*) >= 4
),
sent AS (
    SELECT run_no, started_at, window_end, window_end IN (SELECT started_at FROM starts) AS stops
    FROM messages ASOF JOIN starts ON window_end > started_at
),
entries AS (
    SELECT window_end, tag, count(*) AS cnt,
        row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, tag)::INT AS rank
    FROM sent JOIN window_uses USING (window_end) WHERE received_at >= started_at AND NOT stops
    GROUP BY window_end, tag QUALIFY rank <= 10
)
SELECT run_no, window_end,
    CASE WHEN stops THEN 'stop' WHEN tag IS NULL THEN 'blank' ELSE 'board' END AS outcome,
    coalesce(rank, 0) AS rank, tag, cnt
FROM sent LEFT JOIN entries USING (window_end)
