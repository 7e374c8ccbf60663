WITH entries AS (
    SELECT *, lag(window_end) OVER (PARTITION BY lang, tag ORDER BY window_end)
        IS DISTINCT FROM window_end - INTERVAL 5 SECOND AS enters
    FROM lang_boards
),
numbered AS (
    SELECT *, count_if(enters) OVER (PARTITION BY lang, tag ORDER BY window_end) AS stint
    FROM entries
)
SELECT lang, tag, min(window_end) AS first_end, max(window_end) AS last_end,
    count(*) AS n_windows, min(rank) AS best_rank, max(cnt) AS peak_cnt
FROM numbered GROUP BY lang, tag, stint
