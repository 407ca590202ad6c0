SELECT field, value_text, row_number() OVER (PARTITION BY field ORDER BY value_text) - 1 AS code
FROM (SELECT DISTINCT field, value_text FROM field_texts WHERE field != 'isMobile')
