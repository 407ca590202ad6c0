-- Every session with its documented leaves as text.
SELECT * FROM raw_sessions LEFT JOIN (
    SELECT * FROM (SELECT split, row_id, field, text FROM leaves) PIVOT (any_value(text) FOR field IN (
        'device.browser' AS browser,
        'device.operatingSystem' AS operatingSystem,
        'device.deviceCategory' AS deviceCategory,
        'device.isMobile' AS isMobile,
        'geo_network.continent' AS continent,
        'geo_network.subContinent' AS subContinent,
        'geo_network.country' AS country,
        'geo_network.region' AS region,
        'geo_network.metro' AS metro,
        'geo_network.city' AS city,
        'geo_network.networkDomain' AS networkDomain,
        'totals.hits' AS hits,
        'totals.pageviews' AS pageviews,
        'totals.bounces' AS bounces,
        'totals.newVisits' AS newVisits,
        'totals.transactionRevenue' AS transactionRevenue,
        'traffic_source.campaign' AS campaign,
        'traffic_source.source' AS source,
        'traffic_source.medium' AS medium,
        'traffic_source.keyword' AS keyword,
        'traffic_source.referralPath' AS referralPath,
        'traffic_source.adContent' AS adContent,
        'traffic_source.isTrueDirect' AS isTrueDirect,
        'traffic_source.adwordsClickInfo.page' AS page,
        'traffic_source.adwordsClickInfo.slot' AS slot,
        'traffic_source.adwordsClickInfo.gclId' AS gclId,
        'traffic_source.adwordsClickInfo.adNetworkType' AS adNetworkType,
        'traffic_source.adwordsClickInfo.isVideoAd' AS isVideoAd
    ))
) USING (split, row_id)
