-- daily store footfall over the complete hourly footfall.
WITH days AS (
    SELECT CAST(d AS DATE) AS open_date
    FROM range(DATE '2026-01-05', DATE '2026-03-30', INTERVAL 1 DAY) t(d)
    WHERE isodow(d) <> 7
),
hours AS (SELECT CAST(h AS INTEGER) AS hour FROM range(8, 20) t(h)),
counts AS (
    SELECT door_name, CAST(ts AS DATE) AS open_date, CAST(hour(ts) AS INTEGER) AS hour,
           count(DISTINCT passage_id) AS n
    FROM passages WHERE door_name IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
footfall AS (
    SELECT s.door_name, s.store_id, d.open_date, h.hour,
           CAST(coalesce(c.n, 0) AS BIGINT) AS visits_nb
    FROM sensors s CROSS JOIN days d CROSS JOIN hours h
    LEFT JOIN counts c
      ON c.door_name = s.door_name AND c.open_date = d.open_date AND c.hour = h.hour
),
door_day AS (
    SELECT store_id, door_name, open_date, sum(visits_nb) AS v FROM footfall GROUP BY ALL
),
store_hour AS (
    SELECT store_id, open_date, hour, sum(visits_nb) AS v FROM footfall GROUP BY ALL
),
busiest AS (
    SELECT store_id, open_date, door_name,
           row_number() OVER (PARTITION BY store_id, open_date ORDER BY v DESC, door_name) AS rn
    FROM door_day
),
peak AS (
    SELECT store_id, open_date, hour,
           row_number() OVER (PARTITION BY store_id, open_date ORDER BY v DESC, hour) AS rn
    FROM store_hour
)
SELECT d.store_id, d.open_date, CAST(sum(d.v) AS BIGINT) AS visits, CAST(count(*) AS INTEGER) AS n_doors,
       any_value(b.door_name) AS busiest_door, any_value(p.hour) AS peak_hour
FROM door_day d
JOIN busiest b ON b.store_id = d.store_id AND b.open_date = d.open_date AND b.rn = 1
JOIN peak p ON p.store_id = d.store_id AND p.open_date = d.open_date AND p.rn = 1
GROUP BY d.store_id, d.open_date
