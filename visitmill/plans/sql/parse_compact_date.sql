SELECT split, row_id, visit_date, day FROM sessions
