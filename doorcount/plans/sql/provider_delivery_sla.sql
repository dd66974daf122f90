-- Hours from each day's 20:00 close to the first and last export load, per catalog door and day.
SELECT door_name, open_date,
       (epoch_us(min(loaded_at)) - epoch_us(CAST(open_date AS TIMESTAMP) + INTERVAL 20 HOUR)) // 1000000 / 3600.0 AS first_delay_h,
       (epoch_us(max(loaded_at)) - epoch_us(CAST(open_date AS TIMESTAMP) + INTERVAL 20 HOUR)) // 1000000 / 3600.0 AS last_delay_h,
       count(DISTINCT loaded_at) AS n_loads,
       CAST(count(DISTINCT hour) AS INTEGER) AS n_slots
FROM readings
WHERE hour BETWEEN 8 AND 19 AND isodow(open_date) <> 7
  AND door_name IN (SELECT door_name FROM sensors WHERE door_name IS NOT NULL)
GROUP BY door_name, open_date
