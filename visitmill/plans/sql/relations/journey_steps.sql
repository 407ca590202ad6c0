-- Every purchase with each session of its journey.
SELECT purchase.row_id AS purchase_id, purchase.revenue, coalesce(step.channel_grouping, 'N/A') AS channel,
    step.row_id = purchase.row_id AS is_last, count(*) OVER (PARTITION BY purchase.row_id) AS n_steps,
    row_number() OVER (PARTITION BY purchase.row_id ORDER BY step.visit_start_time, step.row_id) = 1 AS is_first
FROM train purchase
JOIN train step ON step.full_visitor_id IS NOT DISTINCT FROM purchase.full_visitor_id
WHERE purchase.is_buying AND (
    step.row_id = purchase.row_id
    OR (step.full_visitor_id IS NOT NULL AND step.visit_start_time < purchase.visit_start_time)
)
