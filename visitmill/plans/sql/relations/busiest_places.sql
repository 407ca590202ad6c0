SELECT level, CAST(row_number() OVER (PARTITION BY level ORDER BY n_sessions DESC, place) AS INT) AS place_rank,
    * EXCLUDE (level)
FROM places
QUALIFY place_rank <= IF(level = 'subContinent', 10, 5)
