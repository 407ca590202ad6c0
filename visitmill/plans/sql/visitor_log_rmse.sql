SELECT count(*) AS n_visitors, sqrt(avg(pow(ln(1 + predicted) - ln(1 + actual), 2))) AS rmse
FROM (
    SELECT sum(coalesce(revenue, 0)) AS actual, greatest(sum(exp(prediction) - 1), 0) AS predicted
    FROM scored_train
    WHERE full_visitor_id IS NOT NULL
    GROUP BY full_visitor_id
)
