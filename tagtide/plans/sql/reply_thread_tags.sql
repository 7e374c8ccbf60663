WITH RECURSIVE threads (post_id, root_id, depth) AS (
    SELECT DISTINCT r.reply_to_id, r.reply_to_id, 0
    FROM first_deliveries r LEFT JOIN first_deliveries p ON p.post_id = r.reply_to_id
    WHERE r.reply_to_id IS NOT NULL AND p.reply_to_id IS NULL
    UNION ALL
    SELECT r.post_id, root_id, depth + 1
    FROM threads t JOIN first_deliveries r ON r.reply_to_id = t.post_id
),
members AS (SELECT root_id, depth, tags FROM threads LEFT JOIN first_deliveries USING (post_id))
SELECT root_id, root_seen, n_replies, max_depth, coalesce(n, 0) AS n_tags, top_tag
FROM (
    SELECT root_id, bool_and(tags IS NOT NULL) AS root_seen, count(*) - 1 AS n_replies,
        max(depth) AS max_depth
    FROM members GROUP BY root_id
)
LEFT JOIN (
    SELECT root_id, sum(cnt)::BIGINT AS n, first(tag ORDER BY cnt DESC, tag) AS top_tag
    FROM (
        SELECT root_id, tag, count(*) AS cnt
        FROM (SELECT root_id, unnest(tags) AS tag FROM members) GROUP BY ALL
    )
    GROUP BY root_id
) USING (root_id)
