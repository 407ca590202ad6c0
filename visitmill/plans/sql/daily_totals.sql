SELECT day, revenue, pageviews FROM days
