SELECT field, value_text, row_number() OVER (PARTITION BY field ORDER BY is_new, value_text) - 1 AS code, is_new
FROM (SELECT field, value_text, bool_and(split = 'test') AS is_new FROM field_texts WHERE is_category GROUP BY ALL)
