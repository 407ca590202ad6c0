SELECT full_visitor_id, n_buying, max_visit_number FROM visitors WHERE n_buying >= 2
