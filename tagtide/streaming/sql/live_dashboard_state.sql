SELECT lang, lang_name, as_of, rank, tag, cnt FROM last_lang_boards
UNION ALL SELECT NULL, NULL, as_of, rank, tag, cnt FROM last_global_board
