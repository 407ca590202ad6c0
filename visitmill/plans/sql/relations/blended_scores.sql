SELECT row_id, full_visitor_id,
    CAST(len([score FOR score IN [fold_0, fold_1, fold_2, fold_3, fold_4] IF isfinite(score)]) AS INT) AS n_usable,
    CASE WHEN n_usable = 5 THEN (fold_0 + fold_1 + fold_2 + fold_3 + fold_4) / 5 END AS prediction
FROM test_scores
