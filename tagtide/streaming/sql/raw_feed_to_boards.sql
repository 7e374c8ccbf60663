WITH tokens AS (
    SELECT received_at, lang, unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS tag
    FROM line_posts
),
counts AS (
    SELECT window_end, ['language', 'global'][grouping(lang) + 1] AS board, lang, tag,
        count(*) AS cnt
    FROM (
        SELECT lang, tag, time_bucket(INTERVAL 5 SECOND, received_at)
            + to_seconds(unnest(generate_series(5, 60, 5))) AS window_end
        FROM tokens WHERE starts_with(tag, '#')
    )
    GROUP BY GROUPING SETS ((window_end, tag), (window_end, lang, tag))
)
SELECT window_end, board, lang,
    row_number() OVER (PARTITION BY window_end, board, lang ORDER BY cnt DESC, tag)::INT AS rank,
    tag, cnt
FROM counts QUALIFY rank <= 10
