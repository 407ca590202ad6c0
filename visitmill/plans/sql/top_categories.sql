SELECT field, CAST(row_number() OVER (PARTITION BY field ORDER BY n_sessions DESC, value_text) AS INT) AS value_rank,
    value_text, n_sessions
FROM train_value_counts
WHERE field IN (
    'browser', 'deviceCategory', 'operatingSystem', 'channel_grouping', 'city', 'continent', 'country',
    'networkDomain', 'region', 'subContinent'
)
QUALIFY value_rank <= 10
