WITH shop AS (
    SELECT visit_id, count(*) AS n_sessions, CAST(sum(coalesce(revenue, 0)) AS BIGINT) AS shop_revenue
    FROM train
    GROUP BY ALL
), outside AS (
    SELECT visit_key, count(*) AS n_report_rows,
        CAST(sum(CASE WHEN regexp_full_match(report_revenue, '\$[0-9,]{1,11}\.[0-9]{2}')
            THEN CAST(regexp_replace(report_revenue, '[^0-9]', '', 'g') AS BIGINT) * 10000 ELSE 0 END
        ) AS BIGINT) AS reported_revenue
    FROM reports
    WHERE split = 'train'
    GROUP BY ALL
)
SELECT visit_id, n_sessions, n_report_rows, shop_revenue, reported_revenue,
    CASE WHEN shop_revenue = reported_revenue THEN 'equal' WHEN reported_revenue = 0 THEN 'shop_only'
        WHEN shop_revenue = 0 THEN 'report_only' ELSE 'differs' END AS status
FROM shop JOIN outside ON visit_key = CAST(visit_id AS VARCHAR)
WHERE shop_revenue > 0 OR reported_revenue > 0
