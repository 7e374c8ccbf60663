SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, tag)::INT AS rank,
    tag, cnt, gain
FROM (
    SELECT a.*, a.cnt - coalesce(b.cnt, 0) AS gain
    FROM tag_counts a
    LEFT JOIN tag_counts b ON b.tag = a.tag AND b.window_end = a.window_end - INTERVAL 60 SECOND
)
WHERE gain > 0 QUALIFY rank <= 10
