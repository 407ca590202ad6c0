SELECT split, row_id, full_visitor_id,
    CASE WHEN is_placed THEN count(*) OVER earlier END AS n_earlier,
    CASE WHEN is_placed THEN count(*) FILTER (known_revenue > 0) OVER earlier END AS n_earlier_buying,
    CASE WHEN is_placed THEN CAST(coalesce(sum(known_revenue) OVER earlier, 0) AS BIGINT) END AS earlier_revenue,
    CASE WHEN max(visit_number) OVER earlier >= 1
        THEN n_earlier_buying / max(visit_number) OVER earlier END AS earlier_buy_probability
FROM (
    SELECT *, if(split = 'train', revenue, 0) AS known_revenue,
        full_visitor_id IS NOT NULL AND visit_start_time IS NOT NULL AS is_placed
    FROM sessions
)
WINDOW earlier AS (
    PARTITION BY full_visitor_id, is_placed ORDER BY visit_start_time
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
)
