SELECT count(*) AS n_scored, (SELECT count(*) FROM train_sessions) - count(*) AS n_unscored,
    sqrt(avg(error * error)) AS rmse, stddev_pop(log_revenue) AS baseline_rmse
FROM scored_train
