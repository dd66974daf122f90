-- Clean in-house counts as a faulty provider sensor would report them.
WITH days AS (
    SELECT CAST(d AS DATE) AS open_date
    FROM range(DATE '2026-01-05', DATE '2026-03-30', INTERVAL 1 DAY) t(d)
    WHERE isodow(d) <> 7
),
hours AS (
    SELECT CAST(h AS INTEGER) AS hour FROM range(8, 20) t(h)
),
counts AS (
    SELECT door_name, CAST(ts AS DATE) AS open_date, CAST(hour(ts) AS INTEGER) AS hour,
           count(DISTINCT passage_id) AS n
    FROM passages
    WHERE door_name IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
footfall AS (
    SELECT s.door_name, d.open_date, h.hour, CAST(coalesce(c.n, 0) AS BIGINT) AS visits_nb
    FROM sensors s CROSS JOIN days d CROSS JOIN hours h
    LEFT JOIN counts c ON c.door_name = s.door_name AND c.open_date = d.open_date AND c.hour = h.hour
),
log AS (
    SELECT door_name, open_date, hour,
           CASE WHEN bool_or(fault = 'breakdown') THEN 'breakdown' ELSE 'dysfunction' END AS fault
    FROM faults GROUP BY ALL
)
SELECT f.door_name, f.open_date, f.hour,
       CASE WHEN l.fault = 'breakdown' THEN NULL
            WHEN l.fault = 'dysfunction' THEN f.visits_nb * 0.1::DOUBLE
            ELSE CAST(f.visits_nb AS DOUBLE) END AS visits_nb,
       l.fault
FROM footfall f
LEFT JOIN log l ON l.door_name = f.door_name AND l.open_date = f.open_date AND l.hour = f.hour
