SELECT row_id, fold FROM folds
