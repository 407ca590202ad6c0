WITH by_session AS (
    SELECT split, count(*) AS n_sessions, count(*) FILTER (n > 0) AS n_matched, count(*) FILTER (n > 1) AS n_multiplied,
        CAST(sum(greatest(n, 1)) AS BIGINT) AS n_enriched_rows
    FROM (
        SELECT split,
            (SELECT count(*) FROM reports r WHERE r.split = s.split AND visit_key = CAST(visit_id AS VARCHAR)) AS n
        FROM raw_sessions s
    )
    GROUP BY split
), by_report_row AS (
    SELECT split, count(*) AS n_report_rows, count(*) FILTER (visit_key IS NULL) AS n_keyless,
        count(visit_key) FILTER (n_visitors IS NULL) AS n_orphans, count(*) FILTER (n_visitors > 1) AS n_ambiguous
    FROM reports LEFT JOIN (
        SELECT split, CAST(visit_id AS VARCHAR) AS visit_key, count(DISTINCT full_visitor_id) AS n_visitors
        FROM raw_sessions
        GROUP BY ALL
    ) USING (split, visit_key)
    GROUP BY split
)
SELECT split, coalesce(COLUMNS('^(n_.*)'), 0) AS "\1"
FROM (VALUES ('train'), ('test')) splits(split) LEFT JOIN by_session USING (split) LEFT JOIN by_report_row USING (split)
