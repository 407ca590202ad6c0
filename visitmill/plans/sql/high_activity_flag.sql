SELECT split, row_id, hits, pageviews, IF(hits > 5 OR pageviews > 5, 1, 0) AS is_high_hits FROM sessions
