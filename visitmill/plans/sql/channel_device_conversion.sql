SELECT CASE grouping(channel, category) WHEN 0 THEN 'both' WHEN 1 THEN 'channel' WHEN 2 THEN 'device' ELSE 'all' END
        AS level,
    coalesce(channel, '(all)') AS channel_grouping, coalesce(category, '(all)') AS device_category,
    count(*) AS n_sessions, count(DISTINCT full_visitor_id) AS n_visitors,
    count(*) FILTER (bounces > 0) / count(*) AS bounce_share, count(*) FILTER (is_buying) / count(*) AS buy_rate,
    CAST(sum(coalesce(revenue, 0)) AS BIGINT) AS revenue
FROM (SELECT *, coalesce(channel_grouping, 'N/A') AS channel, coalesce(deviceCategory, 'N/A') AS category FROM train)
GROUP BY CUBE (channel, category)
HAVING count(*) > 0
