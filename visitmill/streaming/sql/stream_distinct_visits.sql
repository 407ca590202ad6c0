SELECT session_id, full_visitor_id, visit_date, visit_start_time, hits, revenue
FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM train)
