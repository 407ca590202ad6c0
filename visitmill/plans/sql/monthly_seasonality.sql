SELECT *, (n_sessions / n_days) / (sum(n_sessions) OVER () / sum(n_days) OVER ()) AS traffic_index,
    (revenue / n_days) / (nullif(sum(revenue) OVER (), 0) / sum(n_days) OVER ()) AS revenue_index
FROM (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, count(DISTINCT day) AS n_days, count(*) AS n_sessions,
        count(DISTINCT full_visitor_id) AS n_visitors, CAST(sum(coalesce(revenue, 0)) AS BIGINT) AS revenue
    FROM train
    WHERE day IS NOT NULL
    GROUP BY ALL
)
