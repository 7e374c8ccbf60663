WITH counts AS (
    SELECT hour_start, lang, tag, count(*) AS cnt FROM uses
    WHERE lang NOT IN ('', 'und') GROUP BY ALL
),
norms AS (SELECT hour_start, lang, sqrt(sum(cnt * cnt)) AS norm FROM counts GROUP BY ALL),
products AS (
    SELECT hour_start, a.lang AS lang_a, b.lang AS lang_b, a.cnt * b.cnt AS product
    FROM counts a JOIN counts b USING (hour_start, tag)
)
SELECT hour_start, lang_a, lang_b, count(product) AS n_shared,
    coalesce(sum(product), 0) / scale AS cosine
FROM (
    SELECT hour_start, a.lang AS lang_a, b.lang AS lang_b, a.norm * b.norm AS scale
    FROM norms a JOIN norms b USING (hour_start) WHERE a.lang < b.lang
)
LEFT JOIN products USING (hour_start, lang_a, lang_b)
GROUP BY hour_start, lang_a, lang_b, scale
