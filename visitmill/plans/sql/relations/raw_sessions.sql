-- The three session tables as one.
SELECT 'train' AS split, * FROM train_sessions
UNION ALL BY NAME SELECT 'test' AS split, * FROM test_sessions
UNION ALL BY NAME SELECT 'late' AS split, * FROM late_sessions
