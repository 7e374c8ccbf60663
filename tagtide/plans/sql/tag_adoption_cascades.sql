WITH RECURSIVE adoptions AS (
    SELECT tag, user_id, received_at, coalesce(repost_of_id, reply_to_id) AS parent_id
    FROM first_deliveries JOIN post_tags USING (post_id)
    QUALIFY row_number() OVER (PARTITION BY tag, user_id ORDER BY received_at, post_id) = 1
),
sourced AS (
    SELECT a.tag, a.user_id, s.user_id AS source
    FROM adoptions a
    LEFT JOIN first_deliveries p ON p.post_id = a.parent_id
    LEFT JOIN adoptions s
        ON s.tag = a.tag AND s.user_id = p.user_id AND s.received_at < a.received_at
),
cascades (tag, user_id, origin, depth) AS (
    SELECT tag, user_id, user_id, 0 FROM sourced WHERE source IS NULL
    UNION ALL
    SELECT s.tag, s.user_id, origin, depth + 1
    FROM cascades c JOIN sourced s ON s.tag = c.tag AND s.source = c.user_id
)
SELECT tag, sum(n)::BIGINT AS n_adopters, count(*) AS n_origins, max(depth) AS max_depth,
    max(n) AS largest_cascade
FROM (SELECT tag, origin, count(*) AS n, max(depth) AS depth FROM cascades GROUP BY ALL)
GROUP BY tag
