SELECT row_id, prediction, exp(prediction) - 1 AS predicted_revenue FROM blended_scores
