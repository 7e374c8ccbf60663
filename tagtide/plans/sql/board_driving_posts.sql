WITH top_tags AS (
    SELECT hour_start, tag, count(*) AS cnt,
        row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, tag)::INT AS rank
    FROM uses GROUP BY hour_start, tag QUALIFY rank <= 10
),
sources AS (
    SELECT hour_start, tag, coalesce(repost_of_id, post_id) AS source_id, count(*) AS source_cnt
    FROM uses GROUP BY ALL
)
SELECT t.hour_start, rank, tag, cnt,
    row_number() OVER (PARTITION BY t.hour_start, tag ORDER BY source_cnt DESC, source_id)::INT
        AS source_rank,
    source_id, source_cnt, user_id AS source_user_id, text AS source_text
FROM top_tags t JOIN sources USING (hour_start, tag)
LEFT JOIN first_deliveries ON post_id = source_id
QUALIFY source_rank <= 3
