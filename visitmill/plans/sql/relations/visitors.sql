SELECT full_visitor_id, count(*) AS n_sessions, count(*) FILTER (is_buying) AS n_buying,
    max(visit_number) AS max_visit_number,
    CASE WHEN max_visit_number >= 1 THEN n_buying / max_visit_number END AS buy_probability
FROM train
WHERE full_visitor_id IS NOT NULL
GROUP BY full_visitor_id
