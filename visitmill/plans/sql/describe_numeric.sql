SELECT field, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (
    SELECT field, CAST(number AS DOUBLE) AS x
    FROM train UNPIVOT INCLUDE NULLS (number FOR field IN (
        visit_date, visit_id, visit_number, visit_start_time, hits, pageviews, bounces, newVisits, transactionRevenue
    ))
)
GROUP BY field
