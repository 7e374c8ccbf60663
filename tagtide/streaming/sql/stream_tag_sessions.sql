WITH marked AS (
    SELECT *, coalesce(received_at > INTERVAL 60 SECOND
        + lag(received_at) OVER (PARTITION BY tag ORDER BY received_at), true) AS opens
    FROM uses
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY tag ORDER BY received_at) AS session FROM marked
)
SELECT tag, min(received_at) AS started_at, max(received_at) AS last_seen, count(*) AS cnt,
    count(DISTINCT user_id) AS n_authors
FROM numbered GROUP BY tag, session
