SELECT field, min_text AS constant_text, count(*) OVER () AS n_constant
FROM field_profile
WHERE split = 'train' AND is_constant
