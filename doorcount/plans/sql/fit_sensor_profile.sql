-- Mean and spread of the unweighted curated readings per door.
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
),
fit AS (
    SELECT c.door_name, avg(c.visits_nb / hw.weight) AS avg_door_passes,
           stddev_samp(c.visits_nb / hw.weight) AS std_door_passes,
           count(*) AS n_readings
    FROM curated c JOIN hw ON hw.hour = c.hour
    WHERE c.visits_nb IS NOT NULL
    GROUP BY c.door_name
)
SELECT * FROM fit
