SELECT split, row_id, full_visitor_id, s.visit_id, visit_date, visit_number, visit_start_time,
    codes.* EXCLUDE (split, row_id, visit_id, bounces, new_visits, pageviews),
    isMobile = 'True' AS is_mobile, hits, s.pageviews, s.bounces, newVisits AS new_visits,
    IF(split = 'train', coalesce(revenue, 0), NULL) AS revenue
FROM sessions s JOIN session_codes codes USING (split, row_id)
