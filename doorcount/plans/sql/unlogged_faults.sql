-- Slots where fault flags and the maintenance log disagree.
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
flagged AS (
    SELECT c.door_name, c.open_date, c.hour, c.visits_nb,
           s.avg_door_passes * hw.weight AS expected_visits,
           CASE WHEN c.visits_nb IS NULL THEN 'breakdown'
                WHEN s.avg_door_passes * hw.weight IS NOT NULL
                     AND c.visits_nb < 0.2::DOUBLE * (s.avg_door_passes * hw.weight) THEN 'dysfunction'
           END AS flag
    FROM curated c
    LEFT JOIN sensors s ON s.door_name = c.door_name
    JOIN hw ON hw.hour = c.hour
),
log AS (
    SELECT door_name, open_date, hour,
           CASE WHEN bool_or(fault = 'breakdown') THEN 'breakdown' ELSE 'dysfunction' END AS fault
    FROM faults GROUP BY ALL
)
SELECT * FROM (
    SELECT f.door_name, f.open_date, f.hour, f.visits_nb, f.expected_visits, f.flag,
           l.fault AS logged_fault,
           CASE WHEN f.flag IS NOT NULL AND l.fault IS NULL THEN 'unlogged'
                WHEN f.flag IS NULL AND l.fault IS NOT NULL THEN 'unseen'
                WHEN f.flag <> l.fault THEN 'mismatch' END AS kind
    FROM flagged f
    LEFT JOIN log l ON l.door_name = f.door_name AND l.open_date = f.open_date AND l.hour = f.hour
) WHERE kind IS NOT NULL
