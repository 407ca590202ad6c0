-- One row per train or test session and countable field, under the field's short name.
SELECT split, row_id, field, text, coalesce(text, 'nan') AS value_text,
    field NOT IN ('isMobile', 'visit_id', 'bounces', 'newVisits', 'pageviews') AS is_category
FROM (SELECT * REPLACE (CAST(visit_id AS VARCHAR) AS visit_id) FROM session_texts WHERE split != 'late')
UNPIVOT INCLUDE NULLS (text FOR field IN (
    channel_grouping, browser, deviceCategory, operatingSystem, city, continent, country, metro, networkDomain, region,
    subContinent, adContent, adNetworkType, gclId, page, slot, isVideoAd, campaign, keyword, medium, referralPath,
    source, isTrueDirect, isMobile, visit_id, bounces, newVisits, pageviews
))
