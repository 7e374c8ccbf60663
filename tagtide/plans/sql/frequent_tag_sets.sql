WITH RECURSIVE tagged AS (SELECT count(DISTINCT post_id) AS n FROM post_tags),
sets (post_id, tag_set, last_tag, n_tags) AS (
    SELECT post_id, tag, tag, 1 FROM post_tags
    UNION ALL
    SELECT post_id, tag_set || ' ' || tag, tag, n_tags + 1
    FROM sets JOIN post_tags USING (post_id) WHERE tag > last_tag AND n_tags < 4
)
SELECT tag_set, n_tags, count(*) AS n_posts, count(*) / (SELECT n FROM tagged) AS support
FROM sets WHERE n_tags > 1 GROUP BY tag_set, n_tags
HAVING count(*) >= 3 AND count(*) * 2000 >= (SELECT n FROM tagged)
