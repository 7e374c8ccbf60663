SELECT *, lag(window_end) OVER (PARTITION BY lang ORDER BY window_end) AS prev_since
FROM (
    SELECT lang, window_end, tag, cnt,
        lag(tag) OVER (PARTITION BY lang ORDER BY window_end) AS prev_tag
    FROM lang_boards WHERE rank = 1 QUALIFY tag IS DISTINCT FROM prev_tag
)
