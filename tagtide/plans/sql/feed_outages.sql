SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
    count(*) AS n_after,
    count(*) FILTER (created_at > gap_start AND created_at < gap_end) AS n_held
FROM (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS gap_start, received_at AS gap_end
    FROM posts QUALIFY gap_end > gap_start + INTERVAL 20 SECOND
)
JOIN posts ON received_at >= gap_end AND received_at < gap_end + INTERVAL 60 SECOND
GROUP BY gap_start, gap_end
