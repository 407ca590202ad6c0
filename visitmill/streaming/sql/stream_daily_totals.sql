SELECT * EXCLUDE (sum_log_revenue) FROM days
