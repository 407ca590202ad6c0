SELECT day, count(*) AS n_sessions, count(*) FILTER (is_buying) AS n_buying,
    CAST(sum(coalesce(revenue, 0)) AS BIGINT) AS revenue, CAST(sum(coalesce(pageviews, 0)) AS BIGINT) AS pageviews,
    CAST(sum(coalesce(visit_number, 0)) AS BIGINT) AS visit_number_sum,
    sum(log_revenue) AS sum_log_revenue, avg(log_revenue) AS mean_log_revenue
FROM train
WHERE day IS NOT NULL
GROUP BY day
