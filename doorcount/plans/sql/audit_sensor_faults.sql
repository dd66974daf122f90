-- Flagged fault-day rates per door against configured probabilities.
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
days AS (
    SELECT door_name, open_date, bool_or(flag = 'breakdown') AS brk, bool_or(flag IS NOT NULL) AS dys
    FROM flagged GROUP BY ALL
)
SELECT d.door_name, count(*) AS open_days,
       count(*) FILTER (WHERE d.dys) / count(*) AS pct_dysfunction,
       count(*) FILTER (WHERE d.brk) / count(*) AS pct_breakdown,
       any_value(CASE WHEN s.door_name IS NOT NULL THEN coalesce(s.pct_dysfunction, 0.05::DOUBLE) END) AS configured_dysfunction,
       any_value(CASE WHEN s.door_name IS NOT NULL THEN coalesce(s.pct_breakdown, 0.015::DOUBLE) END) AS configured_breakdown
FROM days d LEFT JOIN sensors s ON s.door_name = d.door_name
GROUP BY d.door_name
