SELECT day, n_sessions, revenue, pageviews, visit_number_sum FROM days
