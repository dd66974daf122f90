-- In-house counts next to the provider's curated readings, per slot held by both.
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
curated AS (
    SELECT door_name, open_date, hour, visits_nb, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY door_name, open_date, hour ORDER BY loaded_at DESC) AS rn
        FROM readings
        WHERE hour BETWEEN 8 AND 19 AND isodow(open_date) <> 7
    ) WHERE rn = 1
)
SELECT f.door_name, f.open_date, f.hour, f.visits_nb AS counted, c.visits_nb AS reported,
       c.visits_nb - f.visits_nb AS diff,
       CASE WHEN f.visits_nb <> 0 THEN c.visits_nb / f.visits_nb END AS ratio
FROM footfall f
JOIN curated c ON c.door_name = f.door_name AND c.open_date = f.open_date AND c.hour = f.hour
