WITH pastes AS (
    SELECT *, coalesce(received_at > INTERVAL 60 SECOND
        + lag(received_at) OVER (PARTITION BY text ORDER BY received_at), true) AS opens
    FROM first_deliveries WHERE len(tags) > 0 AND repost_of_id IS NULL
),
waves AS (
    SELECT *, count_if(opens) OVER (PARTITION BY text ORDER BY received_at) AS wave FROM pastes
)
SELECT text, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS n_posts,
    count(DISTINCT user_id) AS n_accounts, sum(len(tags))::BIGINT AS n_tags
FROM waves GROUP BY text, wave HAVING n_accounts >= 5
