SELECT full_visitor_id, count(prediction) AS n_scored, coalesce(sum(prediction), 0) AS predicted_log_revenue,
    ln(1 + greatest(coalesce(sum(exp(prediction) - 1), 0), 0)) AS log_of_sum
FROM blended_scores
WHERE full_visitor_id IS NOT NULL
GROUP BY ALL
