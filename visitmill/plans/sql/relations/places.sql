SELECT level, place, count(*) AS n_sessions, count(revenue) AS n_recorded, count(*) FILTER (is_buying) AS n_buying,
    avg(coalesce(revenue, 0)) AS mean_revenue
FROM train UNPIVOT (place FOR level IN (country, continent, subContinent))
GROUP BY ALL
