WITH checked AS (
    SELECT split, row_id,
        s.full_visitor_id IS NULL OR s.visit_id IS NULL AS no_id,
        s.day IS NULL OR s.visit_start_time IS NULL AS bad_time,
        coalesce(s.visit_number, 0) < 1 AS bad_visit_number,
        len([
            cell FOR cell IN [t.device, t.geo_network, t.totals, t.traffic_source]
            IF json_type(CASE WHEN json_valid(cell) THEN cell END) = 'OBJECT'
        ]) < 4 AS bad_json,
        len([
            text FOR text IN [t.hits, t.pageviews, t.bounces, t.newVisits, t.transactionRevenue]
            IF NOT regexp_full_match(text, '[0-9]{1,15}')
        ]) > 0 AS bad_number
    FROM sessions s JOIN session_texts t USING (split, row_id)
)
SELECT split, row_id, rule
FROM checked UNPIVOT (is_broken FOR rule IN (no_id, bad_time, bad_visit_number, bad_json, bad_number))
WHERE is_broken
