SELECT stop_at FROM idle_stop JOIN slides ON window_end = stop_at
