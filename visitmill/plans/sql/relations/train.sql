SELECT * FROM typed_sessions WHERE split = 'train'
