-- Configured mean shaped by daypart weights per door and hour.
WITH hw AS (
    SELECT CAST(h AS INTEGER) AS hour,
           coalesce((SELECT product(d.weight) FROM dayparts d
                     WHERE h >= d.start_hour AND h < d.end_hour), 1.0) AS weight
    FROM range(0, 24) t(h)
),
expected AS (
    SELECT s.door_name, hw.hour, hw.weight,
           CAST(trunc(round_even(s.avg_door_passes, 0) * hw.weight) AS BIGINT) AS expected_visits
    FROM sensors s JOIN hw ON hw.hour BETWEEN 8 AND 19
    WHERE s.avg_door_passes IS NOT NULL
)
SELECT * FROM expected
