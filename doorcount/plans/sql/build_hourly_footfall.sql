-- Complete hourly footfall: every catalog door x open day x opening hour,
-- counting distinct passages per slot, 0 where nobody passed.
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
)
SELECT s.door_name, s.store_id, d.open_date, h.hour,
       CAST(coalesce(c.n, 0) AS BIGINT) AS visits_nb
FROM sensors s
CROSS JOIN days d
CROSS JOIN hours h
LEFT JOIN counts c
  ON c.door_name = s.door_name AND c.open_date = d.open_date AND c.hour = h.hour
