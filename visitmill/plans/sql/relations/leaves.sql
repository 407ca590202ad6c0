-- One row per session and leaf, at any depth.
WITH RECURSIVE nodes AS (
    SELECT split, row_id, field, CAST(CASE WHEN json_valid(cell) THEN cell END AS JSON) AS node
    FROM raw_sessions UNPIVOT (cell FOR field IN (device, geo_network, totals, traffic_source))
    UNION ALL
    SELECT split, row_id, field || '.' || member.key, member.value
    FROM (
        SELECT split, row_id, field, unnest(map_entries(CAST(node AS MAP(VARCHAR, JSON)))) AS member
        FROM nodes
        WHERE json_type(node) = 'OBJECT'
    )
)
SELECT split, row_id, field, json_type(node) = 'BOOLEAN' AS is_boolean,
    CASE CAST(node AS VARCHAR) WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' ELSE node ->> '$' END AS text
FROM nodes
WHERE contains(field, '.') AND json_type(node) IS DISTINCT FROM 'OBJECT'
