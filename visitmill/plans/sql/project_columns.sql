SELECT row_id, browser, deviceCategory AS device_category, pageviews, operatingSystem AS operating_system, continent,
    subContinent AS sub_continent, newVisits AS new_visits, hits, city, revenue
FROM train
