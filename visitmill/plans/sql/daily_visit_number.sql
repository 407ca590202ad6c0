SELECT day, n_sessions, visit_number_sum FROM days
