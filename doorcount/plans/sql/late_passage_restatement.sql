-- Door-days whose count rose because passages arrived after 06:00 of the next day.
WITH counted AS (
    SELECT DISTINCT passage_id, door_name, ts, received_at, CAST(ts AS DATE) AS open_date
    FROM passages
    WHERE door_name IN (SELECT door_name FROM sensors) AND ts IS NOT NULL
      AND CAST(ts AS DATE) BETWEEN DATE '2026-01-05' AND DATE '2026-03-29'
      AND isodow(ts) <> 7 AND hour(ts) BETWEEN 8 AND 19
),
flagged AS (
    SELECT *, received_at > CAST(open_date + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 6 HOUR AS late
    FROM counted
)
SELECT door_name, open_date,
       count(*) FILTER (WHERE NOT late) AS on_time_visits,
       count(*) AS final_visits,
       count(*) FILTER (WHERE late) AS late_visits,
       CAST(max(CASE WHEN late THEN (epoch_us(received_at) - epoch_us(ts)) // 1000000 END) AS BIGINT) AS max_delay_seconds
FROM flagged
GROUP BY ALL
HAVING count(*) FILTER (WHERE late) > 0
