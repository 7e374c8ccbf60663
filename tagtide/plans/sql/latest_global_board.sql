SELECT rank, tag, cnt FROM last_global_board
