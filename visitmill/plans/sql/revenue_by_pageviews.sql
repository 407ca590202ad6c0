SELECT coalesce(pageviews, 0) AS pageviews, count(*) AS n_sessions, count(*) FILTER (is_buying) AS n_buying,
    n_buying / n_sessions AS buy_rate, avg(log_revenue) FILTER (is_buying) AS mean_log_revenue,
    median(log_revenue) FILTER (is_buying) AS median_log_revenue
FROM train
GROUP BY 1
