WITH shown AS (
    SELECT lang, rank, unnest((
        SELECT generate_series(
            date_trunc('minute', min(received_at)), max(received_at), INTERVAL 1 MINUTE
        ) FROM posts
    )) + INTERVAL 1 MINUTE AS shown_at
    FROM displayed_places
)
SELECT shown_at, s.lang, w.window_end AS as_of, s.rank, b.tag, b.cnt
FROM shown s
ASOF LEFT JOIN (SELECT DISTINCT lang, window_end FROM lang_boards) w
    ON w.lang = s.lang AND s.shown_at >= w.window_end
LEFT JOIN lang_boards b ON b.lang = s.lang AND b.window_end = w.window_end AND b.rank = s.rank
