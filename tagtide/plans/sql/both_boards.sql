SELECT window_end, lang, tag, count(*) AS cnt, grouping(lang) = 1 AS is_global
FROM window_uses GROUP BY GROUPING SETS ((window_end, tag), (window_end, lang, tag))
