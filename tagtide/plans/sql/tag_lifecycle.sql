SELECT *
FROM (
    SELECT tag, count(*) AS cnt, min(received_at) AS first_seen, max(received_at) AS last_seen,
        list(received_at ORDER BY received_at)[(count(*) + 1) // 2] AS half_at
    FROM uses GROUP BY tag
)
JOIN (
    SELECT tag, first(window_end ORDER BY cnt DESC, window_end) AS peak_end, max(cnt) AS peak_cnt
    FROM tag_counts GROUP BY tag
) USING (tag)
