SELECT *, prediction - log_revenue AS error FROM train JOIN train_scores USING (row_id) WHERE isfinite(prediction)
