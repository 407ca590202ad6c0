SELECT split, row_id, day, CAST(year(day) AS INT) AS visit_year, CAST(month(day) AS INT) AS visit_month,
    CAST(day(day) AS INT) AS visit_day, CAST(isodow(day) - 1 AS INT) AS visit_weekday,
    start_time, CAST(year(start_time) AS INT) AS start_year, CAST(month(start_time) AS INT) AS start_month,
    CAST(day(start_time) AS INT) AS start_day, CAST(isodow(start_time) - 1 AS INT) AS start_weekday
FROM sessions
