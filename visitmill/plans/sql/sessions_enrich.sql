SELECT split, row_id, full_visitor_id, visit_id, matched,
    session_count, avg_session_duration, bounce_rate, report_revenue, transaction_count, goal_conversion_rate
FROM enriched_sessions
