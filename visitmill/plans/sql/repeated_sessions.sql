SELECT split, session_id, count(*) AS n_rows,
    count(DISTINCT (
        channel_grouping, visit_date, device, full_visitor_id, geo_network, totals, traffic_source, visit_id,
        visit_number, visit_start_time
    )) AS n_versions,
    count(DISTINCT visit_date) AS n_dates, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM raw_sessions
WHERE split != 'late' AND session_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
