SELECT lang, as_of, rank, tag, cnt FROM last_lang_boards
