WITH earlier AS (
    SELECT full_visitor_id, IF(max(visit_number) >= 1, count(*) FILTER (is_buying) / max(visit_number), NULL) AS score
    FROM train
    WHERE day < DATE '2024-05-01' AND full_visitor_id IS NOT NULL
    GROUP BY ALL
), later AS (
    SELECT full_visitor_id, bool_or(is_buying) AS bought, sum(revenue) AS revenue
    FROM train
    WHERE day >= DATE '2024-05-01'
    GROUP BY ALL
)
SELECT CASE WHEN score IS NULL THEN 'unscored' WHEN score = 0 THEN 'zero' WHEN score < 0.5 THEN 'low' ELSE 'high' END
        AS band,
    count(*) AS n_visitors, count(bought) AS n_returned, count(*) FILTER (bought) AS n_bought,
    CAST(coalesce(sum(revenue), 0) AS BIGINT) AS later_revenue, n_bought / n_visitors AS buy_rate
FROM earlier LEFT JOIN later USING (full_visitor_id)
GROUP BY band
