SELECT window_end, lang, lang_name, rank, tag, cnt FROM lang_boards JOIN displayed USING (lang)
