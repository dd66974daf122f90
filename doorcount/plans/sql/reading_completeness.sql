-- Delivered, null, missing, restated and late slots per door-day.
WITH curated AS (
    SELECT door_name, open_date, hour, visits_nb, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY door_name, open_date, hour ORDER BY loaded_at DESC) AS rn
        FROM readings
        WHERE hour BETWEEN 8 AND 19 AND isodow(open_date) <> 7
    ) WHERE rn = 1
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
loads AS (
    SELECT door_name, open_date, hour, count(DISTINCT loaded_at) AS n_loads
    FROM readings WHERE hour BETWEEN 8 AND 19 AND isodow(open_date) <> 7 GROUP BY ALL
)
SELECT g.door_name, g.open_date,
       CAST(count(*) FILTER (WHERE g.present) AS INTEGER) AS n_present,
       CAST(count(*) FILTER (WHERE g.present AND g.visits_nb IS NULL) AS INTEGER) AS n_null,
       CAST(12 - count(*) FILTER (WHERE g.present) AS INTEGER) AS n_missing,
       CAST(count(*) FILTER (WHERE l.n_loads > 1) AS INTEGER) AS n_restated,
       CAST(count(*) FILTER (WHERE c.loaded_at > CAST(g.open_date + INTERVAL 3 DAY AS TIMESTAMP)) AS INTEGER) AS n_late
FROM grid g
LEFT JOIN loads l ON l.door_name = g.door_name AND l.open_date = g.open_date AND l.hour = g.hour
LEFT JOIN curated c ON c.door_name = g.door_name AND c.open_date = g.open_date AND c.hour = g.hour
GROUP BY g.door_name, g.open_date
