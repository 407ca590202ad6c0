-- One row per split and field.
WITH plain AS (
    SELECT split, field, IF(field LIKE 'visit%', 'integer', 'text') AS kind, count(text) AS n_values,
        count(DISTINCT text) AS n_texts, min(text) AS min_text, max(text) AS max_text
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_sessions) UNPIVOT INCLUDE NULLS (text FOR field IN (
        channel_grouping, visit_date, full_visitor_id, session_id, visit_id, visit_number, visit_start_time
    ))
    GROUP BY ALL
), nested AS (
    SELECT split, field, IF(bool_and(is_boolean) FILTER (text IS NOT NULL), 'boolean', 'text'), count(text),
        count(DISTINCT text), min(text), max(text)
    FROM leaves
    GROUP BY ALL
)
SELECT *, n_texts + CAST(n_values < n_rows AS INT) = 1 AS is_constant
FROM (SELECT * FROM plain UNION ALL SELECT * FROM nested)
JOIN (SELECT split, count(*) AS n_rows FROM raw_sessions WHERE split != 'late' GROUP BY ALL) USING (split)
