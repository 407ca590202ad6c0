SELECT day, count(*) FILTER (is_current) AS n_sessions,
    CAST(coalesce(sum(revenue) FILTER (is_current), 0) AS BIGINT) AS revenue,
    CAST(coalesce(sum(pageviews) FILTER (is_current), 0) AS BIGINT) AS pageviews,
    CAST(coalesce(sum(revenue) FILTER (is_current), 0) - coalesce(sum(revenue) FILTER (was_current), 0) AS BIGINT)
        AS revenue_change,
    bool_or(split = 'late') AS touched
FROM (
    SELECT *, row_number() OVER (visit ORDER BY split = 'late' DESC, row_id DESC) = 1 AS is_current,
        split = 'train' AND row_number() OVER (visit ORDER BY split = 'train' DESC, row_id DESC) = 1 AS was_current
    FROM typed_sessions
    WHERE split != 'test' AND session_id IS NOT NULL AND day IS NOT NULL
    WINDOW visit AS (PARTITION BY session_id, day)
)
GROUP BY day
