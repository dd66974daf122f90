-- Runs of three or more consecutive blank first-loaded open hours per door and day.
WITH first_loads AS (
    SELECT door_name, open_date, hour, visits_nb, loaded_at FROM (
        SELECT *, row_number() OVER (PARTITION BY door_name, open_date, hour ORDER BY loaded_at) AS rn
        FROM readings WHERE hour BETWEEN 8 AND 19 AND isodow(open_date) <> 7
    ) WHERE rn = 1
),
blank AS (
    SELECT *, hour - row_number() OVER (PARTITION BY door_name, open_date ORDER BY hour) AS run
    FROM first_loads WHERE visits_nb IS NULL
)
SELECT door_name, open_date, min(hour) AS start_hour, max(hour) AS end_hour, max(loaded_at) AS alert_at
FROM blank GROUP BY door_name, open_date, run
HAVING count(*) >= 3
