SELECT row_id, full_visitor_id, visit_id, visit_key IS NOT NULL AS matched, r.* EXCLUDE (split, client_id, visit_key)
FROM train_sessions LEFT JOIN reports r ON split = 'train' AND visit_key = CAST(visit_id AS VARCHAR)
