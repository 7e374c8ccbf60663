WITH shown AS (
    SELECT * FROM sent_boards
    WHERE (board = 'global' OR lang IS NOT NULL)
        AND message_id IN (SELECT message_id FROM decisions WHERE action = 'relay')
    QUALIFY row_number() OVER (
        PARTITION BY server_id, lang ORDER BY received_at DESC, message_id DESC, board_no DESC
    ) = 1
),
pages AS (
    SELECT server_id, unnest(list_append((SELECT list(lang) FROM displayed), NULL)) AS lang
    FROM (SELECT DISTINCT server_id FROM relay_messages)
)
SELECT p.server_id, p.lang, p.rank, e.tag, e.cnt, s.received_at AS as_of
FROM (SELECT *, unnest(range(1, 11))::INT AS rank FROM pages) p
LEFT JOIN shown s ON s.server_id = p.server_id AND s.lang IS NOT DISTINCT FROM p.lang
LEFT JOIN sent_entries e
    ON e.message_id = s.message_id AND e.board_no = s.board_no AND e.rank = p.rank
