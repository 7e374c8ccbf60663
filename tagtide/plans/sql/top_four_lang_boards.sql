SELECT l.window_end, lang_rank, l.lang, lang_total, rank, tag, cnt
FROM (
    SELECT window_end, lang, count(*) AS lang_total,
        row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, lang NULLS LAST)::INT
            AS lang_rank
    FROM window_uses GROUP BY window_end, lang QUALIFY lang_rank <= 4
) l
JOIN lang_boards b ON b.window_end = l.window_end AND b.lang IS NOT DISTINCT FROM l.lang
