-- Catalog refreshed with fitted profiles and logged rates.
WITH curated AS (
    SELECT door_name, open_date, hour, visits_nb, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY door_name, open_date, hour ORDER BY loaded_at DESC) AS rn
        FROM readings
        WHERE hour BETWEEN 8 AND 19 AND isodow(open_date) <> 7
    ) WHERE rn = 1
),
hw AS (
    SELECT CAST(h AS INTEGER) AS hour,
           coalesce((SELECT product(d.weight) FROM dayparts d
                     WHERE h >= d.start_hour AND h < d.end_hour), 1.0) AS weight
    FROM range(0, 24) t(h)
),
fit AS (
    SELECT c.door_name, avg(c.visits_nb / hw.weight) AS avg_door_passes,
           stddev_samp(c.visits_nb / hw.weight) AS std_door_passes,
           count(*) AS n_readings
    FROM curated c JOIN hw ON hw.hour = c.hour
    WHERE c.visits_nb IS NOT NULL
    GROUP BY c.door_name
),
door_days AS (SELECT DISTINCT door_name, open_date FROM curated),
logged_days AS (
    SELECT door_name, open_date, bool_or(fault = 'breakdown') AS brk FROM faults GROUP BY ALL
),
rates AS (
    SELECT d.door_name, count(*) AS open_days,
           count(l.door_name) AS dysfunction_days,
           count(*) FILTER (WHERE l.brk) AS breakdown_days
    FROM door_days d
    LEFT JOIN logged_days l ON l.door_name = d.door_name AND l.open_date = d.open_date
    GROUP BY d.door_name
)
SELECT s.door_name, s.store_id,
       CASE WHEN coalesce(f.n_readings, 0) >= 24 AND f.std_door_passes IS NOT NULL THEN f.avg_door_passes ELSE s.avg_door_passes END AS avg_door_passes,
       CASE WHEN coalesce(f.n_readings, 0) >= 24 AND f.std_door_passes IS NOT NULL THEN f.std_door_passes ELSE s.std_door_passes END AS std_door_passes,
       CASE WHEN coalesce(r.open_days, 0) >= 20 THEN r.dysfunction_days / r.open_days ELSE coalesce(s.pct_dysfunction, 0.05::DOUBLE) END AS pct_dysfunction,
       CASE WHEN coalesce(r.open_days, 0) >= 20 THEN r.breakdown_days / r.open_days ELSE coalesce(s.pct_breakdown, 0.015::DOUBLE) END AS pct_breakdown,
       CASE WHEN coalesce(f.n_readings, 0) >= 24 AND f.std_door_passes IS NOT NULL THEN 'fitted' ELSE 'configured' END AS profile_source,
       CASE WHEN coalesce(r.open_days, 0) >= 20 THEN 'logged' ELSE 'configured' END AS rates_source,
       coalesce(f.n_readings, 0) AS n_readings,
       coalesce(r.open_days, 0) AS open_days
FROM sensors s
LEFT JOIN fit f ON f.door_name = s.door_name
LEFT JOIN rates r ON r.door_name = s.door_name
