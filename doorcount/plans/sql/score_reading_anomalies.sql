-- z-score of each curated reading against the configured profile.
WITH curated AS (
    SELECT door_name, open_date, hour, visits_nb, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY door_name, open_date, hour ORDER BY loaded_at DESC) AS rn
        FROM readings
        WHERE hour BETWEEN 8 AND 19 AND isodow(open_date) <> 7
    ) WHERE rn = 1
),
hw AS (
    SELECT CAST(h AS INTEGER) AS hour,
           coalesce((SELECT product(d.weight) FROM dayparts d
                     WHERE h >= d.start_hour AND h < d.end_hour), 1.0) AS weight
    FROM range(0, 24) t(h)
)
SELECT c.door_name, c.open_date, c.hour, c.visits_nb / hw.weight AS unweighted,
       CASE WHEN s.std_door_passes <> 0 THEN (c.visits_nb / hw.weight - s.avg_door_passes) / s.std_door_passes END AS z_score,
       abs(CASE WHEN s.std_door_passes <> 0 THEN (c.visits_nb / hw.weight - s.avg_door_passes) / s.std_door_passes END) > 3 AS is_outlier
FROM curated c JOIN hw ON hw.hour = c.hour
LEFT JOIN sensors s ON s.door_name = c.door_name
