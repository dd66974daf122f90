-- Distinct on-time passages per open slot of catalog doors (arrived by the hour's end + 2 h).
SELECT door_name, CAST(ts AS DATE) AS open_date, CAST(hour(ts) AS INTEGER) AS hour,
       count(DISTINCT passage_id) AS visits_nb
FROM passages
WHERE door_name IN (SELECT door_name FROM sensors) AND ts IS NOT NULL
  AND isodow(ts) <> 7 AND hour(ts) BETWEEN 8 AND 19
  AND received_at <= date_trunc('hour', ts) + INTERVAL 3 HOUR
GROUP BY ALL
