SELECT * EXCLUDE (buy_probability) FROM visitors
