SELECT hour_start, tag, sum(n)::BIGINT AS cnt, count(*) AS n_authors,
    first(user_id ORDER BY n DESC, user_id) AS top_user_id, max(n) / sum(n) AS top_share,
    sum(n * n) / (sum(n) * sum(n)) AS concentration
FROM (SELECT hour_start, tag, user_id, count(*) AS n FROM uses GROUP BY ALL)
GROUP BY hour_start, tag
