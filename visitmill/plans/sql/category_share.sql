SELECT *, 100 * n_sessions / sum(n_sessions) OVER (PARTITION BY field) AS share_percent
FROM train_value_counts
WHERE field IN ('isMobile', 'browser', 'deviceCategory', 'operatingSystem', 'channel_grouping', 'subContinent')
