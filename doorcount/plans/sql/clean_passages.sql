-- Distinct passages with a time and an exact catalog door name.
SELECT DISTINCT p.passage_id, p.door_name, p.ts, p.received_at
FROM passages p
WHERE p.ts IS NOT NULL AND p.door_name IN (SELECT door_name FROM sensors)
