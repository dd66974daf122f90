-- Hourly footfall in which runs of zeros, at hours with at least 20 usual visits together, take the usual visits.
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
    SELECT s.door_name, s.store_id, d.open_date, h.hour,
           CAST(coalesce(c.n, 0) AS BIGINT) AS visits_nb
    FROM sensors s
    CROSS JOIN days d
    CROSS JOIN hours h
    LEFT JOIN counts c
      ON c.door_name = s.door_name AND c.open_date = d.open_date AND c.hour = h.hour
),
active AS (
    SELECT door_name, open_date FROM footfall GROUP BY ALL HAVING sum(visits_nb) > 0
),
usual AS (
    SELECT door_name, isodow(open_date) AS weekday, hour, avg(visits_nb) AS usual
    FROM footfall SEMI JOIN active USING (door_name, open_date) GROUP BY ALL
),
-- Among the zeros of a day, hour minus rank stays the same as long as hours are consecutive.
zeros AS (
    SELECT f.door_name, f.open_date, f.hour, coalesce(u.usual, 0) AS usual,
           f.hour - row_number() OVER (PARTITION BY f.door_name, f.open_date ORDER BY f.hour) AS run
    FROM footfall f LEFT JOIN usual u
      ON u.door_name = f.door_name AND u.weekday = isodow(f.open_date) AND u.hour = f.hour
    WHERE f.visits_nb = 0
),
runs AS (
    SELECT *, round(sum(usual) OVER (PARTITION BY door_name, open_date, run), 9) >= 20 AS silent FROM zeros
)
SELECT f.door_name, f.store_id, f.open_date, f.hour, f.visits_nb AS counted, coalesce(r.silent, false) AS silent,
       CASE WHEN r.silent THEN r.usual ELSE CAST(f.visits_nb AS DOUBLE) END AS visits_nb
FROM footfall f LEFT JOIN runs r USING (door_name, open_date, hour)
