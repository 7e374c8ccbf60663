SELECT span_seconds, window_end, lang,
    row_number() OVER (PARTITION BY span_seconds, window_end, lang ORDER BY count(*) DESC, tag)::INT
        AS rank,
    tag, count(*) AS cnt
FROM (
    SELECT span_seconds, lang, tag, date_trunc('minute', received_at)
        + to_seconds(unnest(generate_series(60, span_seconds, 60))) AS window_end
    FROM (SELECT *, unnest([300, 900, 3600]) AS span_seconds FROM uses)
)
GROUP BY span_seconds, window_end, lang, tag QUALIFY rank <= 10
