SELECT split, CAST(row_number() OVER (PARTITION BY split ORDER BY row_id) AS INT) AS row_no,
    row_id, full_visitor_id, visit_date, channel_grouping, browser, country, hits
FROM sessions
QUALIFY row_no <= 5
