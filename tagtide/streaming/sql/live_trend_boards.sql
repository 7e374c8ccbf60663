SELECT window_end, board, lang, rank, tag, cnt FROM all_boards
