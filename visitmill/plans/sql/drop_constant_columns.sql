SELECT split, field, n_values
FROM field_profile
WHERE field NOT IN ('session_id', 'traffic_source.campaignCode')
    AND field NOT IN (SELECT field FROM field_profile WHERE split = 'train' AND is_constant)
