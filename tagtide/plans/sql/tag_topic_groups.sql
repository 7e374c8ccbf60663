WITH RECURSIVE links AS (
    SELECT tag, other FROM tag_pairs WHERE n_together >= 2 AND 20 * n_together >= n_either
),
reachable (tag, start) AS (
    SELECT tag, tag FROM links GROUP BY tag HAVING tag < min(other)
    UNION
    SELECT other, start FROM reachable JOIN links USING (tag) WHERE other > start
),
topics AS (SELECT tag, min(start) AS topic FROM reachable GROUP BY tag)
SELECT tag, topic, n_tags, n_posts
FROM topics JOIN (
    SELECT topic, count(DISTINCT tag) AS n_tags, count(DISTINCT post_id) AS n_posts
    FROM topics JOIN post_tags USING (tag) GROUP BY topic
) USING (topic)
