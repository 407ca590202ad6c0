-- Every train and test session with a code for each field of the vocabulary.
SELECT * FROM (SELECT split, row_id, field, code FROM field_texts JOIN vocabulary USING (field, value_text))
PIVOT (any_value(code) FOR field IN (
    'channel_grouping', 'browser', 'deviceCategory' AS device_category, 'operatingSystem' AS operating_system, 'city',
    'continent', 'country', 'metro', 'networkDomain' AS network_domain, 'region', 'subContinent' AS sub_continent,
    'adContent' AS ad_content, 'adNetworkType' AS ad_network_type, 'gclId' AS gcl_id, 'page', 'slot',
    'isVideoAd' AS is_video_ad, 'campaign', 'keyword', 'medium', 'referralPath' AS referral_path, 'source',
    'isTrueDirect' AS is_true_direct, 'visit_id', 'bounces', 'newVisits' AS new_visits, 'pageviews'
))
