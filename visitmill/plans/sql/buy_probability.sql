SELECT * EXCLUDE (n_sessions) FROM visitors
