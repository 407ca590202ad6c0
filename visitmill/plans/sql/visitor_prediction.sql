SELECT * FROM predicted_visitors
