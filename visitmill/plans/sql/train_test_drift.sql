SELECT field, count(*) FILTER (n_train > 0) AS n_train_values, count(*) FILTER (n_test > 0) AS n_test_values,
    count(*) FILTER (n_train = 0) AS n_unseen_values,
    CAST(sum(IF(n_train = 0, n_test, 0)) AS BIGINT) AS n_unseen_sessions,
    sum(abs(
        n_train / (SELECT nullif(count(*), 0) FROM train_sessions)
        - n_test / (SELECT nullif(count(*), 0) FROM test_sessions)
    )) / 2 AS distance
FROM (
    SELECT field, value_text, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
    FROM field_texts
    WHERE is_category
    GROUP BY ALL
)
GROUP BY field
