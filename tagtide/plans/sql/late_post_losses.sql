WITH fronts AS (
    SELECT pane_end, max(max(created_at))
        OVER (ORDER BY pane_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM deliveries GROUP BY pane_end
),
judged AS (
    SELECT *, created_at < front - to_seconds(wait_seconds) AS is_lost
    FROM (SELECT *, unnest([0, 5, 60, 120, 600, 3600]) AS wait_seconds FROM deliveries)
    JOIN fronts USING (pane_end)
)
SELECT hour_start, wait_seconds, count(*) AS n_posts, count(*) FILTER (is_lost) AS lost_posts,
    coalesce(sum(len(tags)) FILTER (is_lost), 0)::BIGINT AS lost_tags
FROM judged GROUP BY hour_start, wait_seconds
