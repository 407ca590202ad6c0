SELECT * FROM visitors
