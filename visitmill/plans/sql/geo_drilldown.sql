WITH prefixes AS (
    SELECT list_slice(route, 1, depth) AS path, count(*) AS n_sessions, count(*) FILTER (is_buying) AS n_buying,
        CAST(sum(coalesce(revenue, 0)) AS BIGINT) AS revenue
    FROM (
        SELECT [coalesce(step, 'N/A') FOR step IN [continent, subContinent, country, region, city]] AS route,
            unnest(range(6)) AS depth, is_buying, revenue
        FROM train
    )
    GROUP BY ALL
)
SELECT CAST(len(p.path) AS INT) AS depth, coalesce(p.path[1], '(all)') AS continent,
    coalesce(p.path[2], '(all)') AS sub_continent, coalesce(p.path[3], '(all)') AS country,
    coalesce(p.path[4], '(all)') AS region, coalesce(p.path[5], '(all)') AS city,
    p.n_sessions, p.n_buying, p.revenue, IF(len(p.path) > 0, p.n_sessions / parent.n_sessions, NULL) AS parent_share
FROM prefixes p LEFT JOIN prefixes parent ON parent.path = array_pop_back(p.path)
