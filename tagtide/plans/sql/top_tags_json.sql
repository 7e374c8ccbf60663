SELECT window_end, event_name, payload FROM global_messages
