SELECT * EXCLUDE (split, full_visitor_id, report_revenue, transaction_count) FROM features WHERE split = 'train'
