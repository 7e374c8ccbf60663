WITH sorted AS (
    SELECT date_trunc('minute', received_at) AS minute_start, strlen(raw_line) AS bytes,
        CASE WHEN regexp_full_match(raw_line, '[ \t\r\n]*') THEN 'keep_alive'
            WHEN doc IS NULL THEN 'malformed'
            WHEN line_id IN (SELECT line_id FROM line_posts) THEN 'post'
            WHEN try_cast(regexp_extract(doc -> '$.delete.status.id', '^-?\d+$') AS BIGINT)
                IS NOT NULL THEN 'delete'
            WHEN coalesce(doc ->> '$.limit', doc ->> '$.warning', doc ->> '$.disconnect')
                IS NOT NULL THEN 'notice'
            ELSE 'invalid' END AS kind
    FROM json_lines
)
SELECT minute_start, kind, count(*) AS n_lines, sum(bytes)::BIGINT AS n_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY minute_start) AS share
FROM sorted GROUP BY minute_start, kind
