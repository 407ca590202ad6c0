SELECT full_visitor_id, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
    min(day) AS first_day, max(day) AS last_day, CAST(sum(coalesce(pageviews, 0)) AS BIGINT) AS pageviews,
    CAST(coalesce(sum(revenue) FILTER (split = 'train'), 0) AS BIGINT) AS revenue,
    first(channel_grouping ORDER BY visit_start_time, split DESC, row_id) FILTER (visit_start_time IS NOT NULL)
        AS first_channel,
    last(country ORDER BY visit_start_time, split DESC, row_id) FILTER (visit_start_time IS NOT NULL) AS last_country
FROM sessions
WHERE full_visitor_id IS NOT NULL
GROUP BY full_visitor_id
