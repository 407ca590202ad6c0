SELECT fold, count(*) AS n_scored, sqrt(avg(error * error)) AS rmse
FROM scored_train JOIN folds USING (row_id)
GROUP BY fold
