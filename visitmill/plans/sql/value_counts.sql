SELECT value_text, n_sessions FROM train_value_counts WHERE field = 'isMobile'
