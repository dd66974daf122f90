-- Logged fault-day rates per door over its door-days with readings.
WITH curated AS (
    SELECT door_name, open_date, hour, visits_nb, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY door_name, open_date, hour ORDER BY loaded_at DESC) AS rn
        FROM readings
        WHERE hour BETWEEN 8 AND 19 AND isodow(open_date) <> 7
    ) WHERE rn = 1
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
SELECT door_name, open_days, dysfunction_days, breakdown_days,
       dysfunction_days / open_days AS pct_dysfunction, breakdown_days / open_days AS pct_breakdown
FROM rates
