SELECT window_end, rank, tag, b.cnt,
    row_number() OVER (PARTITION BY window_end, tag ORDER BY l.cnt DESC, lang NULLS LAST)::INT
        AS lang_rank,
    lang, l.cnt AS lang_cnt
FROM global_boards b JOIN lang_counts l USING (window_end, tag)
