SELECT window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY count(DISTINCT user_id) DESC, tag)::INT
        AS rank,
    tag, count(DISTINCT user_id) AS n_authors, count(*) AS cnt
FROM window_uses GROUP BY window_end, tag QUALIFY rank <= 10
