-- Passages whose wall-clock hour is 8 to 19; repeats and all columns kept.
SELECT passage_id, door_name, ts, received_at
FROM passages
WHERE ts IS NOT NULL AND hour(ts) >= 8 AND hour(ts) < 20
