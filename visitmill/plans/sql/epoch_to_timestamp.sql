SELECT split, row_id, visit_start_time, start_time FROM sessions
