SELECT day, count(*) AS n_sessions, count(prediction) AS n_scored,
    coalesce(sum(exp(prediction) - 1), 0) AS predicted_revenue
FROM sessions LEFT JOIN blended_scores USING (row_id)
WHERE split = 'test' AND day IS NOT NULL
GROUP BY day
