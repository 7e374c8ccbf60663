SELECT lang, tag, count(*) AS cnt, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM uses GROUP BY lang, tag
