SELECT window_end, rank, tag, cnt FROM global_boards
