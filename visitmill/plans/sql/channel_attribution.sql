SELECT channel AS channel_grouping, count(DISTINCT purchase_id) AS n_journeys,
    CAST(coalesce(sum(revenue) FILTER (is_first), 0) AS BIGINT) AS first_revenue,
    CAST(coalesce(sum(revenue) FILTER (is_last), 0) AS BIGINT) AS last_revenue,
    coalesce(sum(revenue / n_steps), 0) AS linear_revenue
FROM (SELECT DISTINCT coalesce(channel_grouping, 'N/A') AS channel FROM train)
LEFT JOIN journey_steps USING (channel)
GROUP BY channel
