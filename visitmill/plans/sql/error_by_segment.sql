SELECT field, value_text, count(*) AS n_scored, avg(error) AS bias, sqrt(avg(error * error)) AS rmse
FROM scored_train UNPIVOT (value_text FOR field IN (channel_grouping, deviceCategory, country))
GROUP BY ALL
