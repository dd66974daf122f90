-- Runs of consecutive blank hours in the trusted grid.
WITH curated AS (
    SELECT door_name, open_date, hour, visits_nb, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY door_name, open_date, hour ORDER BY loaded_at DESC) AS rn
        FROM readings
        WHERE hour BETWEEN 8 AND 19 AND isodow(open_date) <> 7
    ) WHERE rn = 1
),
log AS (
    SELECT door_name, open_date, hour,
           CASE WHEN bool_or(fault = 'breakdown') THEN 'breakdown' ELSE 'dysfunction' END AS fault
    FROM faults GROUP BY ALL
),
days AS (
    SELECT CAST(d AS DATE) AS open_date
    FROM range(DATE '2026-01-05', DATE '2026-03-30', INTERVAL 1 DAY) t(d)
    WHERE isodow(d) <> 7
),
hours AS (SELECT CAST(h AS INTEGER) AS hour FROM range(8, 20) t(h)),
fed AS (
    SELECT s.door_name, s.store_id FROM sensors s
    WHERE s.door_name IN (SELECT door_name FROM curated)
),
grid AS (
    SELECT f.door_name, f.store_id, d.open_date, h.hour,
           c.visits_nb, c.door_name IS NOT NULL AS present
    FROM fed f CROSS JOIN days d CROSS JOIN hours h
    LEFT JOIN curated c ON c.door_name = f.door_name AND c.open_date = d.open_date AND c.hour = h.hour
),
curate AS (
    SELECT g.door_name, g.store_id, g.open_date, g.hour,
           CASE WHEN NOT g.present OR l.fault = 'breakdown' THEN NULL
                WHEN l.fault = 'dysfunction' THEN g.visits_nb * CAST(10 AS DOUBLE)
                ELSE g.visits_nb END AS visits_nb,
           g.present, l.fault,
           CASE WHEN NOT g.present THEN 'missing'
                WHEN l.fault IS NOT NULL THEN l.fault
                WHEN g.visits_nb IS NULL THEN 'null' ELSE 'ok' END AS state
    FROM grid g
    LEFT JOIN log l ON l.door_name = g.door_name AND l.open_date = g.open_date AND l.hour = g.hour
),
blank AS (
    SELECT *, hour - row_number() OVER (PARTITION BY door_name, open_date ORDER BY hour) AS run
    FROM curate WHERE state IN ('missing', 'breakdown', 'null')
)
SELECT door_name, open_date, min(hour) AS start_hour, max(hour) AS end_hour,
       CAST(count(*) AS INTEGER) AS n_hours,
       CAST(count(*) FILTER (WHERE state = 'missing') AS INTEGER) AS n_missing
FROM blank GROUP BY door_name, open_date, run
