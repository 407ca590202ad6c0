SELECT * FROM blended_scores
