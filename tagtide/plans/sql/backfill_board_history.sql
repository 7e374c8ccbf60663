SELECT date_trunc('hour', window_end) AS hour_start, board, count(*) AS n_entries,
    count(DISTINCT window_end) AS n_windows, count(DISTINCT tag) AS n_tags,
    sum(cnt)::BIGINT AS total_cnt
FROM all_boards GROUP BY ALL
