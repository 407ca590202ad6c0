SELECT cohort_start, CAST(date_diff('month', cohort_start, day) AS INTEGER) AS months_since, cohort_size,
    count(DISTINCT full_visitor_id) AS n_active, count(DISTINCT full_visitor_id) FILTER (is_buying) AS n_buyers,
    n_active / cohort_size AS retention, CAST(sum(coalesce(train.revenue, 0)) AS BIGINT) AS revenue,
    sum(sum(coalesce(train.revenue, 0))) OVER (PARTITION BY cohort_start ORDER BY months_since) / cohort_size
        AS value_per_visitor
FROM train
JOIN (
    SELECT full_visitor_id, CAST(date_trunc('month', min(day)) AS DATE) AS cohort_start,
        count(*) OVER (PARTITION BY cohort_start) AS cohort_size
    FROM train
    WHERE full_visitor_id IS NOT NULL AND day IS NOT NULL
    GROUP BY full_visitor_id
) USING (full_visitor_id)
WHERE day IS NOT NULL
GROUP BY cohort_start, months_since, cohort_size
