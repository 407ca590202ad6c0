SELECT field, n_rows - n_values AS n_missing, n_missing / n_rows AS missing_share, count(*) OVER () AS n_fields_missing
FROM field_profile
WHERE split = 'train' AND n_values < n_rows
