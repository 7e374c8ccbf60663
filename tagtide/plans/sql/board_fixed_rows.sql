SELECT lang, rank, tag, cnt
FROM displayed_places LEFT JOIN (
    SELECT * FROM lang_boards WHERE window_end = (
        SELECT window_end FROM window_uses
        GROUP BY window_end ORDER BY count(*) DESC, window_end LIMIT 1
    )
) USING (lang, rank)
