-- Twelve slots per open day for provider-fed catalog doors.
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
)
SELECT door_name, open_date, hour, visits_nb, present FROM grid
