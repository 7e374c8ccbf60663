SELECT message_id, server_id, received_at, board, board_no, lang, rank, tag, cnt FROM sent_entries
