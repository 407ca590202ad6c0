-- Every session with its counters as numbers, its day and its start time.
SELECT *, transactionRevenue AS revenue, ln(1 + coalesce(transactionRevenue, 0)) AS log_revenue,
    coalesce(transactionRevenue > 0, false) AS is_buying
FROM (
    SELECT * EXCLUDE (hits, pageviews, bounces, newVisits, transactionRevenue),
        TRY_CAST(
            regexp_extract(COLUMNS('^(hits|pageviews|bounces|newVisits|transactionRevenue)$'), '^[0-9]{1,15}$')
            AS BIGINT
        ) AS "\1",
        CASE WHEN visit_date BETWEEN 10000000 AND 99999999
            THEN CAST(try_strptime(CAST(visit_date AS VARCHAR), '%Y%m%d') AS DATE) END AS day,
        CASE WHEN visit_start_time BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(visit_start_time * 1000000) END AS start_time
    FROM session_texts
)
