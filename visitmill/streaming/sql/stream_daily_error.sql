SELECT day, count(*) AS n_scored, avg(error) AS bias, sqrt(avg(error * error)) AS rmse
FROM scored_train
WHERE day IS NOT NULL
GROUP BY day
