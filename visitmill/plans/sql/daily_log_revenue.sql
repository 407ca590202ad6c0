SELECT day, n_sessions, sum_log_revenue, mean_log_revenue FROM days
