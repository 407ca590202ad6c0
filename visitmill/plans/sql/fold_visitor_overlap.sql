SELECT fold, count(*) AS n_sessions, count(*) FILTER (is_buying) AS n_buying,
    count(DISTINCT full_visitor_id) AS n_visitors,
    count(DISTINCT full_visitor_id) FILTER (n_folds > 1) AS n_shared_visitors,
    count(full_visitor_id) FILTER (n_folds > 1) AS n_shared_sessions
FROM (
    SELECT fold, full_visitor_id, is_buying, count(DISTINCT fold) OVER (PARTITION BY full_visitor_id) AS n_folds
    FROM train JOIN folds USING (row_id)
)
GROUP BY fold
