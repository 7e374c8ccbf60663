WITH RECURSIVE nodes AS (
    SELECT tag, sum(n_together)::BIGINT AS strength, count(*) OVER () AS n
    FROM tag_pairs GROUP BY tag
),
scores (step, tag, score) AS (
    SELECT 0, tag, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, other, 0.15::DOUBLE / n + 0.85 * sum(score * n_together / strength)
    FROM scores JOIN nodes USING (tag) JOIN tag_pairs USING (tag)
    WHERE step < 20 GROUP BY step, other, n
)
SELECT tag, strength, score FROM scores JOIN nodes USING (tag) WHERE step = 20
