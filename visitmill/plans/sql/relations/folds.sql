SELECT row_id, CAST(ntile(5) OVER (ORDER BY row_id) - 1 AS INT) AS fold FROM train_sessions
