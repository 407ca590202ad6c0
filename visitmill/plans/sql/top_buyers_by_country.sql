SELECT country,
    CAST(row_number() OVER (PARTITION BY country ORDER BY buy_probability DESC, full_visitor_id) AS INT) AS buyer_rank,
    * EXCLUDE (country)
FROM (
    SELECT country, full_visitor_id, count(*) FILTER (is_buying) AS n_buying, max(visit_number) AS max_visit_number,
        n_buying / nullif(max_visit_number, 0) AS buy_probability
    FROM train
    WHERE country IS NOT NULL AND full_visitor_id IS NOT NULL
    GROUP BY country, full_visitor_id
)
WHERE n_buying >= 1 AND max_visit_number >= 1
QUALIFY buyer_rank <= 10
