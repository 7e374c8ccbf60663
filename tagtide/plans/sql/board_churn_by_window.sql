WITH entries AS (
    SELECT window_seconds, window_end, tag, count(*) AS cnt
    FROM (
        SELECT *, pane_end + to_seconds(unnest(range(0, window_seconds, 5))) AS window_end
        FROM (SELECT pane_end, tag, unnest([30, 60, 120, 300]) AS window_seconds FROM uses)
    )
    GROUP BY window_seconds, window_end, tag
    QUALIFY row_number() OVER (PARTITION BY window_seconds, window_end ORDER BY cnt DESC, tag) <= 10
)
SELECT a.window_seconds, date_trunc('hour', a.window_end) AS hour_start, count(*) AS n_entries,
    avg((b.tag IS NULL)::INT) AS new_share, avg((a.cnt = 1)::INT) AS single_use_share
FROM entries a
LEFT JOIN entries b ON b.window_seconds = a.window_seconds AND b.tag = a.tag
    AND b.window_end = a.window_end - INTERVAL 5 SECOND
GROUP BY ALL
