SELECT window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, tag)::INT AS rank,
    tag, count(*) AS cnt
FROM (
    SELECT tag, pane_end + to_seconds(unnest(range(0, 60, 5))) AS window_end
    FROM (SELECT pane_end, unnest(tags) AS tag FROM first_deliveries)
)
GROUP BY window_end, tag QUALIFY rank <= 10
