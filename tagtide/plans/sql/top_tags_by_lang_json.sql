SELECT window_end, event_name, payload FROM lang_messages
