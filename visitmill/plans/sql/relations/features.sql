SELECT split, row_id, full_visitor_id, IF(split = 'train', log_revenue, NULL) AS label,
    codes.* EXCLUDE (split, row_id, referral_path, visit_id, bounces, new_visits, pageviews),
    session_count, avg_session_duration, bounce_rate, ln(1 + report_revenue) AS report_revenue, transaction_count,
    goal_conversion_rate, visit_number, hits, coalesce(s.pageviews, 0) AS pageviews, coalesce(s.bounces, 0) AS bounces,
    coalesce(newVisits, 0) AS new_visits, CAST(isMobile = 'True' AS INT) AS is_mobile,
    CAST(year(day) AS INT) AS visit_year, CAST(month(day) AS INT) AS visit_month, CAST(day(day) AS INT) AS visit_day,
    CAST(isodow(day) - 1 AS INT) AS visit_weekday, CAST(month(start_time) AS INT) AS start_month,
    CAST(day(start_time) AS INT) AS start_day, CAST(isodow(start_time) - 1 AS INT) AS start_weekday,
    CASE WHEN hits > 0 THEN coalesce(s.pageviews, 0) / hits WHEN hits = 0 AND s.pageviews > 0 THEN 0 END
        AS pageviews_per_hit,
    IF(hits > 5 OR s.pageviews > 5, 1, 0) AS is_high_hits
FROM enriched_sessions s JOIN session_codes codes USING (split, row_id)
