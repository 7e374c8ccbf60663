WITH tags AS (
    SELECT window_end, rank, '{"tag":' || to_json(tag)::VARCHAR || ',"topLangs":[' || string_agg(
        '{' || coalesce('"lang":' || to_json(lang)::VARCHAR || ',', '') || '"count":' || l.cnt || '}',
        ',' ORDER BY l.cnt DESC, lang NULLS LAST
    ) || ']}' AS item
    FROM global_boards JOIN lang_counts l USING (window_end, tag) GROUP BY window_end, rank, tag
)
SELECT window_end, 'topLangsByTag' AS event_name,
    '[' || coalesce(string_agg(item, ',' ORDER BY rank), '') || ']' AS payload
FROM slides LEFT JOIN tags USING (window_end) GROUP BY window_end
