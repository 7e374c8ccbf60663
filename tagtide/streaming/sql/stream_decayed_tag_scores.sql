SELECT tag, sum(pow(0.5, (epoch_us(as_of) - epoch_us(received_at)) / 600e6)) AS score,
    count(*) AS cnt, max(received_at) AS last_seen, as_of
FROM (SELECT *, (SELECT max(received_at) FROM posts) AS as_of FROM uses)
GROUP BY tag, as_of
