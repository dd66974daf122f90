-- One row per door-day with hour-ordered readings.
WITH curated AS (
    SELECT door_name, open_date, hour, visits_nb, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY door_name, open_date, hour ORDER BY loaded_at DESC) AS rn
        FROM readings
        WHERE hour BETWEEN 8 AND 19 AND isodow(open_date) <> 7
    ) WHERE rn = 1
)
SELECT door_name, open_date,
       list({'hour': hour, 'visits_nb': visits_nb} ORDER BY hour) AS datas,
       CAST(count(*) AS INTEGER) AS n_readings,
       CAST(count(*) FILTER (WHERE visits_nb IS NULL) AS INTEGER) AS n_null
FROM curated GROUP BY ALL
