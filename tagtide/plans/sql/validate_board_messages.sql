WITH entries AS (
    SELECT *, cnt > lag(cnt) OVER (PARTITION BY message_id, board_no ORDER BY rank) AS rises
    FROM sent_entries
),
faults AS (
    SELECT message_id, server_id, unnest([
        CASE WHEN count(*) > 10 THEN 'too_long' END,
        CASE WHEN bool_or(rises) THEN 'unsorted' END,
        CASE WHEN count(tag) > count(DISTINCT tag) THEN 'repeated_tag' END,
        CASE WHEN count(*) > count(*) FILTER (tag LIKE '#%' AND cnt >= 1) THEN 'bad_entry' END
    ]) AS fault
    FROM entries GROUP BY message_id, server_id, board_no
)
SELECT message_id, server_id, fault, count(*)::INT AS n_boards
FROM faults WHERE fault IS NOT NULL GROUP BY ALL
UNION ALL SELECT message_id, server_id, 'unreadable', 0 FROM board_messages WHERE doc IS NULL
