SELECT full_visitor_id, predicted_log_revenue FROM predicted_visitors
