SELECT split, row_id, hits, pageviews,
    CASE WHEN hits > 0 THEN coalesce(pageviews, 0) / hits WHEN hits = 0 AND pageviews > 0 THEN 0 END
        AS pageviews_per_hit
FROM sessions
