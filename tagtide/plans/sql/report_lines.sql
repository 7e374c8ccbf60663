SELECT window_end, lang, heading, entries FROM lang_report
