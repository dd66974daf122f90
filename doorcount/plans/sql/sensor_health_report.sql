-- Coverage, blank and faulty shares, flags and silent days per door.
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
zero AS (
    SELECT door_name, count(*) AS zero_days FROM (
        SELECT door_name, open_date FROM curate GROUP BY ALL
        HAVING bool_and(present AND coalesce(visits_nb = 0, false))
    ) GROUP BY ALL
),
nflag AS (SELECT door_name, count(*) AS n_flagged FROM flagged WHERE flag IS NOT NULL GROUP BY ALL)
SELECT c.door_name, count(*) AS n_slots,
       avg(CASE WHEN state = 'missing' THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_missing,
       avg(CASE WHEN state = 'breakdown' THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_breakdown,
       avg(CASE WHEN state = 'dysfunction' THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_dysfunction,
       avg(CASE WHEN state = 'null' THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_null,
       coalesce(any_value(n.n_flagged), 0) AS n_flagged,
       max(CASE WHEN present THEN c.open_date END) AS last_reading_date,
       coalesce(any_value(z.zero_days), 0) AS zero_days
FROM curate c
LEFT JOIN nflag n ON n.door_name = c.door_name
LEFT JOIN zero z ON z.door_name = c.door_name
GROUP BY c.door_name
