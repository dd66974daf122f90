-- Daily visits as reported and after correction and imputation.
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
hw AS (
    SELECT CAST(h AS INTEGER) AS hour,
           coalesce((SELECT product(d.weight) FROM dayparts d
                     WHERE h >= d.start_hour AND h < d.end_hour), 1.0) AS weight
    FROM range(0, 24) t(h)
),
expected AS (
    SELECT s.door_name, hw.hour, hw.weight,
           CAST(trunc(round_even(s.avg_door_passes, 0) * hw.weight) AS BIGINT) AS expected_visits
    FROM sensors s JOIN hw ON hw.hour BETWEEN 8 AND 19
    WHERE s.avg_door_passes IS NOT NULL
),
imputed AS (
    SELECT c.door_name, c.open_date, c.hour,
           coalesce(c.visits_nb, CAST(e.expected_visits AS DOUBLE)) AS visits_nb,
           c.visits_nb IS NULL AND e.expected_visits IS NOT NULL AS imputed
    FROM curate c LEFT JOIN expected e ON e.door_name = c.door_name AND e.hour = c.hour
),
reported AS (SELECT door_name, open_date, sum(visits_nb) AS reported_visits FROM curated GROUP BY ALL)
SELECT i.door_name, i.open_date, sum(i.visits_nb) AS visits, any_value(r.reported_visits) AS reported_visits,
       CAST(count(*) FILTER (WHERE i.imputed) AS INTEGER) AS n_imputed,
       CAST(count(*) FILTER (WHERE i.visits_nb IS NULL) AS INTEGER) AS n_unknown
FROM imputed i LEFT JOIN reported r ON r.door_name = i.door_name AND r.open_date = i.open_date
GROUP BY i.door_name, i.open_date
