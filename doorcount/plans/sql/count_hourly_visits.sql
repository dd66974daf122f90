-- Distinct passages per door name as written, date and hour of ts.
SELECT door_name, CAST(ts AS DATE) AS open_date, CAST(hour(ts) AS INTEGER) AS hour,
       count(DISTINCT passage_id) AS visits_nb
FROM passages
WHERE door_name IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
