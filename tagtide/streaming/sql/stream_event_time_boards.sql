SELECT window_end, lang,
    row_number() OVER (PARTITION BY window_end, lang ORDER BY count(*) DESC, tag)::INT AS rank,
    tag, count(*) AS cnt
FROM (
    SELECT lang, tag, time_bucket(INTERVAL 5 SECOND, created_at)
        + to_seconds(unnest(generate_series(5, 60, 5))) AS window_end
    FROM uses WHERE received_at <= created_at + INTERVAL 120 SECOND
)
GROUP BY window_end, lang, tag QUALIFY rank <= 10
