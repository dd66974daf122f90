-- Runs of consecutive open days with at least one flagged reading per door.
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
days AS (
    SELECT door_name, open_date,
           count(*) FILTER (WHERE flag = 'breakdown') AS n_breakdown,
           count(*) FILTER (WHERE flag = 'dysfunction') AS n_dysfunction,
           (open_date - DATE '1970-01-05') // 7 * 6 + (open_date - DATE '1970-01-05') % 7 AS day_no
    FROM flagged WHERE flag IS NOT NULL GROUP BY door_name, open_date
),
runs AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY door_name ORDER BY day_no) AS run FROM days
)
SELECT door_name, min(open_date) AS first_day, max(open_date) AS last_day,
       CAST(count(*) AS INTEGER) AS n_days, sum(n_breakdown) AS n_breakdown,
       sum(n_dysfunction) AS n_dysfunction
FROM runs GROUP BY door_name, run
