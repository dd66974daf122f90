-- Passages without a known door or a time, grouped by the raw door name.
WITH flagged AS (
    SELECT DISTINCT p.passage_id, p.door_name, p.ts,
           p.door_name IN (SELECT door_name FROM sensors) AS known_door
    FROM passages p
)
SELECT door_name, coalesce(known_door, false) AS known_door,
       count(DISTINCT passage_id) AS n_passages,
       count(DISTINCT passage_id) FILTER (WHERE ts IS NULL) AS n_null_ts,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM flagged
WHERE NOT coalesce(known_door, false) OR ts IS NULL
GROUP BY ALL
