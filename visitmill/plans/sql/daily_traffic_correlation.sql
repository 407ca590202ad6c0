SELECT unnest(['n_sessions', 'visit_number_sum', 'pageviews']) AS traffic, count(*) AS n_days,
    nullif(
        unnest([corr(n_sessions, revenue), corr(visit_number_sum, revenue), corr(pageviews, revenue)]),
        CAST('NaN' AS DOUBLE)
    ) AS correlation
FROM days
