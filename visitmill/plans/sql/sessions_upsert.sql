SELECT session_id, visit_date,
    CASE WHEN split = 'train' THEN 'kept' WHEN bool_or(split = 'train') OVER visit THEN 'updated' ELSE 'inserted' END
        AS change,
    row_id, full_visitor_id, hits, pageviews, revenue
FROM typed_sessions
WHERE split != 'test' AND session_id IS NOT NULL AND visit_date IS NOT NULL
WINDOW visit AS (PARTITION BY session_id, visit_date)
QUALIFY row_number() OVER (visit ORDER BY split = 'late' DESC, row_id DESC) = 1
