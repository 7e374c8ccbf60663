SELECT post_id, received_at, created_at, user_id, lang, text,
    last_received_at, l.followers, n_deliveries
FROM first_deliveries
JOIN (
    SELECT post_id, max(received_at) AS last_received_at,
        last(followers ORDER BY received_at) AS followers,
        count(DISTINCT received_at) AS n_deliveries
    FROM posts GROUP BY post_id
) l USING (post_id)
WHERE post_id NOT IN (SELECT post_id FROM post_deletes)
