SELECT *, sum(revenue) OVER (ORDER BY decile) / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM (
    SELECT decile, count(*) AS n_sessions, count(*) FILTER (is_buying) AS n_buying, avg(prediction) AS mean_prediction,
        avg(log_revenue) AS mean_label, CAST(sum(coalesce(revenue, 0)) AS BIGINT) AS revenue
    FROM (SELECT *, CAST(ntile(10) OVER (ORDER BY prediction DESC, row_id) AS INT) AS decile FROM scored_train)
    GROUP BY decile
)
