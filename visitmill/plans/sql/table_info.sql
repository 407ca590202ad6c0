SELECT split, field, kind, n_values, n_rows, count(*) OVER (PARTITION BY split) AS n_fields FROM field_profile
