SELECT row_id, coalesce(adContent, 'N/A') AS ad_content, coalesce(slot, 'N/A') AS slot,
    coalesce(isVideoAd, 'N/A') AS is_video_ad, coalesce(adNetworkType, 'N/A') AS ad_network_type,
    coalesce(gclId, 'N/A') AS gcl_id, coalesce(isTrueDirect, 'N/A') AS is_true_direct,
    coalesce(referralPath, 'N/A') AS referral_path, coalesce(keyword, 'N/A') AS keyword,
    CASE WHEN regexp_full_match(page, '[0-9]{1,15}') THEN CAST(page AS BIGINT) ELSE 0 END AS page,
    coalesce(bounces, 0) AS bounces, coalesce(newVisits, 0) AS new_visits, coalesce(pageviews, 0) AS pageviews,
    coalesce(revenue, 0) AS revenue
FROM train
