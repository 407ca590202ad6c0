SELECT field, any_value(split) AS only_in
FROM field_profile
WHERE contains(field, '.')
GROUP BY field
HAVING count(*) = 1
