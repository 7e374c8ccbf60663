WITH periods AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, received_at) AS period_start, tag, count(*) AS cnt
    FROM uses GROUP BY ALL
),
compared AS (
    SELECT p.period_start, p.tag, p.cnt, coalesce(sum(e.cnt), 0) AS hour_before
    FROM periods p LEFT JOIN periods e ON e.tag = p.tag
        AND e.period_start < p.period_start AND e.period_start >= p.period_start - INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT period_start, tag, cnt, hour_before / 12 AS baseline,
    (cnt - baseline) / sqrt(baseline + 1) AS score
FROM compared
WHERE cnt >= 5 AND 4 * cnt >= hour_before AND period_start - INTERVAL 1 HOUR
    >= (SELECT time_bucket(INTERVAL 5 MINUTE, min(received_at)) FROM posts)
