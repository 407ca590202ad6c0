WITH variables AS (
    SELECT row_id, field, CAST(code AS DOUBLE) AS x
    FROM field_texts JOIN vocabulary USING (field, value_text)
    WHERE split = 'train' AND is_category
    UNION ALL
    SELECT row_id, field, x
    FROM (
        SELECT row_id, CAST(isMobile = 'True' AS BIGINT) AS isMobile, visit_date, visit_id, visit_number,
            visit_start_time, hits, coalesce(pageviews, 0) AS pageviews, coalesce(bounces, 0) AS bounces,
            coalesce(newVisits, 0) AS newVisits, coalesce(revenue, 0) AS transactionRevenue
        FROM train
    ) UNPIVOT INCLUDE NULLS (x FOR field IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT a.field AS field_a, b.field AS field_b, count(a.x + b.x) AS n_pairs,
    nullif(corr(a.x, b.x), CAST('NaN' AS DOUBLE)) AS correlation
FROM variables a JOIN variables b USING (row_id)
GROUP BY ALL
