-- Every train and test session, once per matching report row and at least once, with the measures as codes.
WITH coded AS (
    SELECT split, visit_key,
        dense_rank() OVER (ORDER BY coalesce(session_count, 'nan')) - 1 AS session_count,
        dense_rank() OVER (ORDER BY coalesce(avg_session_duration, 'nan')) - 1 AS avg_session_duration,
        dense_rank() OVER (ORDER BY coalesce(bounce_rate, 'nan')) - 1 AS bounce_rate,
        dense_rank() OVER (ORDER BY coalesce(report_revenue, 'nan')) - 1 AS report_revenue,
        dense_rank() OVER (ORDER BY coalesce(transaction_count, 'nan')) - 1 AS transaction_count,
        dense_rank() OVER (ORDER BY coalesce(goal_conversion_rate, 'nan')) - 1 AS goal_conversion_rate
    FROM reports
)
SELECT s.*, visit_key IS NOT NULL AS matched, coalesce(session_count, 0) AS session_count,
    coalesce(avg_session_duration, 0) AS avg_session_duration, coalesce(bounce_rate, 0) AS bounce_rate,
    coalesce(report_revenue, 0) AS report_revenue, coalesce(transaction_count, 0) AS transaction_count,
    coalesce(goal_conversion_rate, 0) AS goal_conversion_rate
FROM sessions s LEFT JOIN coded ON coded.split = s.split AND visit_key = CAST(visit_id AS VARCHAR)
