WITH matches AS (
    SELECT DISTINCT post_id, p.received_at AS posted_at, d.received_at AS deleted_at,
        p.user_id, lang, tags
    FROM deliveries p JOIN post_deletes d USING (post_id)
    WHERE deleted_at BETWEEN posted_at - INTERVAL 60 SECOND AND posted_at + INTERVAL 600 SECOND
)
SELECT post_id, posted_at, deleted_at, tag, user_id, lang, count(*) AS cnt
FROM (SELECT *, unnest(tags) AS tag FROM matches) GROUP BY ALL
