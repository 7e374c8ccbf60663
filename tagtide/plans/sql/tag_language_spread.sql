SELECT tag, lang, cnt, first_seen, row_number() OVER reach::INT AS reach_order,
    first(lang) OVER reach AS origin_lang,
    (epoch_us(first_seen) - epoch_us(min(first_seen) OVER reach)) // 1000000 AS lag_seconds
FROM (
    SELECT tag, lang, count(*) AS cnt, min(received_at) AS first_seen
    FROM uses WHERE lang NOT IN ('', 'und') GROUP BY tag, lang
)
WINDOW reach AS (PARTITION BY tag ORDER BY first_seen, lang)
QUALIFY count(*) OVER (PARTITION BY tag) > 1
