SELECT row_id, coalesce(pageviews, 0) AS pageviews, log_revenue FROM train WHERE is_buying
