SELECT window_end, lang, rank, tag, cnt FROM lang_boards
