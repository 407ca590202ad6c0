SELECT field, value_text, count(*) AS n_sessions
FROM field_texts
WHERE split = 'train' AND text IS NOT NULL
GROUP BY ALL
