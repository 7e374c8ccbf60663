SELECT window_end, tag, cnt FROM tag_counts
