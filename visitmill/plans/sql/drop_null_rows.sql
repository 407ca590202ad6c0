SELECT row_id, day, revenue, pageviews
FROM train
WHERE day IS NOT NULL AND revenue IS NOT NULL AND pageviews IS NOT NULL
