SELECT window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY sum(followers) DESC, tag)::INT AS rank,
    tag, sum(followers)::BIGINT AS n_followers, count(*) AS n_posts
FROM (
    SELECT tag, followers, pane_end + to_seconds(unnest(range(0, 60, 5))) AS window_end
    FROM first_deliveries JOIN post_tags USING (post_id) WHERE followers > 0
)
GROUP BY window_end, tag QUALIFY rank <= 10
