SELECT CAST(row_number() OVER (ORDER BY buy_probability DESC, full_visitor_id) AS INT) AS buyer_rank,
    * EXCLUDE (n_sessions)
FROM visitors
WHERE max_visit_number >= 1
QUALIFY buyer_rank <= 10
