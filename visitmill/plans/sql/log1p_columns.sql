SELECT row_id, revenue, log_revenue FROM train
