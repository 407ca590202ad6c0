SELECT split, client_id, visit_key,
    CASE WHEN regexp_full_match(visit_key, '0|-?[1-9][0-9]*') THEN TRY_CAST(visit_key AS BIGINT) END AS visit_id
FROM reports
