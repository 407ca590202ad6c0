SELECT date_trunc('hour', start_time) AS hour_start, coalesce(channel_grouping, 'N/A') AS channel_grouping,
    count(*) AS n_sessions, count(*) FILTER (bounces > 0) AS n_bounced,
    CAST(sum(coalesce(revenue, 0)) AS BIGINT) AS revenue
FROM train
WHERE start_time IS NOT NULL
GROUP BY 1, 2
