SELECT window_end, tag, cnt,
    rank() OVER by_count::INT AS rank,
    count(*) OVER (PARTITION BY window_end, cnt) AS n_tied,
    count(*) OVER by_count <= 10 AS is_certain
FROM tag_counts WINDOW by_count AS (PARTITION BY window_end ORDER BY cnt DESC) QUALIFY rank <= 10
