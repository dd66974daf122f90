-- Curated readings with logged undercounts x10 and breakdowns blanked.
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
)
SELECT c.door_name, c.open_date, c.hour,
       CASE WHEN l.fault = 'breakdown' THEN NULL
            WHEN l.fault = 'dysfunction' THEN c.visits_nb * CAST(10 AS DOUBLE)
            ELSE c.visits_nb END AS visits_nb,
       l.fault
FROM curated c
LEFT JOIN log l ON l.door_name = c.door_name AND l.open_date = c.open_date AND l.hour = c.hour
