WITH RECURSIVE
-- Every delivery with its tags, its hour and the end of its 5-second pane.
deliveries AS (
    SELECT *,
        list_filter(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+'), lambda t: starts_with(t, '#'))
            AS tags,
        date_trunc('hour', received_at) AS hour_start,
        time_bucket(INTERVAL 5 SECOND, received_at) + INTERVAL 5 SECOND AS pane_end
    FROM posts
),
first_deliveries AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
),
-- Every tag occurrence, and the same once for each of its twelve windows.
uses AS (SELECT * EXCLUDE (tags, text), unnest(tags) AS tag FROM deliveries),
window_uses AS (
    SELECT *, pane_end + to_seconds(unnest(range(0, 60, 5))) AS window_end FROM uses
),
tag_counts AS (SELECT window_end, tag, count(*) AS cnt FROM window_uses GROUP BY ALL),
lang_counts AS (SELECT window_end, lang, tag, count(*) AS cnt FROM window_uses GROUP BY ALL),
global_boards AS (
    SELECT window_end,
        row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, tag)::INT AS rank, tag, cnt
    FROM tag_counts QUALIFY rank <= 10
),
lang_boards AS (
    SELECT window_end, lang,
        row_number() OVER (PARTITION BY window_end, lang ORDER BY cnt DESC, tag)::INT AS rank,
        tag, cnt
    FROM lang_counts QUALIFY rank <= 10
),
all_boards AS (
    SELECT window_end, 'language' AS board, lang, rank, tag, cnt FROM lang_boards
    UNION ALL SELECT window_end, 'global', NULL, rank, tag, cnt FROM global_boards
),
-- The first and the last pane with a post, and every window that the feed spans.
feed AS (SELECT min(pane_end) AS first_pane, max(pane_end) AS last_pane FROM deliveries),
slides AS (
    SELECT unnest(generate_series(first_pane, last_pane + INTERVAL 55 SECOND, INTERVAL 5 SECOND))
        AS window_end
    FROM feed
),
-- The slide after the fourth blank one.
idle_stop AS (
    SELECT window_end + INTERVAL 5 SECOND AS stop_at
    FROM slides ANTI JOIN tag_counts USING (window_end) ORDER BY window_end LIMIT 1 OFFSET 3
),
global_messages AS (
    SELECT window_end, 'topTags' AS event_name, coalesce(payload, '[]') AS payload
    FROM slides LEFT JOIN (
        SELECT window_end,
            to_json(list({'tag': tag, 'count': cnt} ORDER BY rank))::VARCHAR AS payload
        FROM global_boards GROUP BY window_end
    ) USING (window_end)
),
lang_messages AS (
    SELECT window_end, 'topTagByLangs' AS event_name,
        '[' || coalesce(string_agg(board, ',' ORDER BY lang NULLS FIRST), '') || ']' AS payload
    FROM slides LEFT JOIN (
        SELECT window_end, lang,
            '{' || coalesce('"lang":' || to_json(lang)::VARCHAR || ',', '') || '"topTags":'
            || to_json(list({'tag': tag, 'count': cnt} ORDER BY rank))::VARCHAR || '}' AS board
        FROM lang_boards GROUP BY window_end, lang
    ) USING (window_end)
    GROUP BY window_end
),
lang_report AS (
    SELECT window_end, lang, coalesce(lang, 'null') || ' :' AS heading,
        string_agg(' (' || tag || ',' || cnt || ')', '' ORDER BY rank) AS entries
    FROM lang_boards GROUP BY window_end, lang
),
displayed AS (
    SELECT code AS lang, name AS lang_name FROM lang_dim ANTI JOIN lang_blacklist USING (code)
),
displayed_places AS (SELECT *, unnest(range(1, 11))::INT AS rank FROM displayed),
-- What the dashboard shows just after the latest post.
last_global_board AS (
    SELECT as_of, p.rank, tag, cnt
    FROM (SELECT last_pane AS as_of, unnest(range(1, 11))::INT AS rank FROM feed) p
    LEFT JOIN global_boards b ON b.window_end = as_of AND b.rank = p.rank
),
last_lang_boards AS (
    SELECT lang, lang_name, window_end AS as_of, rank, tag, cnt
    FROM displayed_places
    LEFT JOIN (
        SELECT lang, max(window_end) AS window_end FROM lang_boards
        WHERE window_end <= (SELECT last_pane FROM feed) GROUP BY lang
    ) USING (lang)
    LEFT JOIN lang_boards USING (lang, window_end, rank)
),
-- The tags of each post, once each, and how often two of them meet, in both directions.
post_tags AS (SELECT post_id, unnest(list_distinct(tags)) AS tag FROM first_deliveries),
tag_posts AS (SELECT tag, count(*) AS n_posts FROM post_tags GROUP BY tag),
tag_pairs AS (
    SELECT p.*, a.n_posts + b.n_posts - n_together AS n_either
    FROM (
        SELECT a.tag, b.tag AS other, count(*) AS n_together
        FROM post_tags a JOIN post_tags b ON a.post_id = b.post_id AND a.tag <> b.tag GROUP BY ALL
    ) p
    JOIN tag_posts a ON a.tag = p.tag JOIN tag_posts b ON b.tag = p.other
),
-- Raw lines with their JSON object, if they are one. A JSON integer is told by how it is written.
json_lines AS (
    SELECT *, CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^[ \t\r\n]*\{')
        THEN raw_line END::JSON AS doc
    FROM feed_lines
),
line_posts AS (
    SELECT line_id, received_at, doc,
        try_cast(regexp_extract(doc -> '$.id', '^-?\d+$') AS BIGINT) AS post_id,
        CASE WHEN json_type(doc, '$.lang') = 'VARCHAR' THEN doc ->> '$.lang' END AS lang,
        doc ->> '$.text' AS text
    FROM json_lines WHERE post_id IS NOT NULL AND json_type(doc, '$.text') = 'VARCHAR'
),
-- Board messages with their JSON list, if they are one, their boards and those boards' entries.
board_messages AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^[ \t\r\n]*\[')
        THEN payload END::JSON AS doc
    FROM relay_messages WHERE event_name IN ('topTags', 'topTagByLangs')
),
sent_boards AS (
    SELECT message_id, server_id, received_at, 'global' AS board, 1 AS board_no,
        NULL::VARCHAR AS lang, json_extract(doc, '$[*]') AS entries
    FROM board_messages WHERE event_name = 'topTags' AND doc IS NOT NULL
    UNION ALL
    SELECT message_id, server_id, received_at, 'language', board_no::INT,
        CASE WHEN json_type(item, '$.lang') = 'VARCHAR' THEN item ->> '$.lang' END,
        json_extract(item, '$.topTags[*]')
    FROM (
        SELECT *, unnest(json_extract(doc, '$[*]')) AS item,
            generate_subscripts(json_extract(doc, '$[*]'), 1) AS board_no
        FROM board_messages WHERE event_name = 'topTagByLangs'
    )
),
sent_entries AS (
    SELECT * EXCLUDE (entry),
        CASE WHEN json_type(entry, '$.tag') = 'VARCHAR' THEN entry ->> '$.tag' END AS tag,
        try_cast(regexp_extract(entry -> '$.count', '^-?\d+$') AS BIGINT) AS cnt
    FROM (
        SELECT * EXCLUDE (entries), generate_subscripts(entries, 1)::INT AS rank,
            unnest(entries) AS entry
        FROM sent_boards
    )
),
-- Each server's messages in order, and its state after each of them.
server_messages AS (
    SELECT * EXCLUDE (payload),
        row_number() OVER (PARTITION BY server_id ORDER BY received_at, message_id) AS position,
        event_name = 'topTags'
            AND coalesce(regexp_replace(payload, '[ \t\r\n]', '', 'g') = '[]', false) AS is_blank
    FROM relay_messages
),
server_states (server_id, position, action, blanks, job_on) AS (
    SELECT DISTINCT server_id, 0::BIGINT, '', 0, false FROM relay_messages
    UNION ALL
    SELECT m.server_id, m.position,
        CASE WHEN event_name = 'browser' AND NOT job_on THEN 'launch'
            WHEN event_name = 'topTags' AND blanks = 4 THEN 'shutdown'
            WHEN event_name IN ('topTags', 'topTagByLangs') THEN 'relay' ELSE 'ignore' END AS done,
        CASE WHEN done = 'shutdown' THEN 0 ELSE blanks + is_blank::INT END,
        done = 'launch' OR (job_on AND done <> 'shutdown')
    FROM server_states s
    JOIN server_messages m ON m.server_id = s.server_id AND m.position = s.position + 1
),
decisions AS (SELECT * FROM server_messages JOIN server_states USING (server_id, position))
