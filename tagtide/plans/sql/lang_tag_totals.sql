SELECT window_end, lang, tag, cnt FROM lang_counts
