SELECT window_end, coalesce(p.n, 0) AS n_posts, coalesce(t.n, 0) AS n_tags,
    coalesce(t.n_distinct, 0) AS n_distinct_tags, t.n IS NULL AS is_blank,
    count(*) FILTER (t.n IS NULL) OVER (ORDER BY window_end) AS blanks_so_far
FROM slides
LEFT JOIN (
    SELECT window_end, count(*) AS n
    FROM (SELECT pane_end + to_seconds(unnest(range(0, 60, 5))) AS window_end FROM deliveries)
    GROUP BY window_end
) p USING (window_end)
LEFT JOIN (
    SELECT window_end, count(*) AS n, count(DISTINCT tag) AS n_distinct
    FROM window_uses GROUP BY window_end
) t USING (window_end)
