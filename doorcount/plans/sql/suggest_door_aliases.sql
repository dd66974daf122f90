-- Catalog door suggested for each unknown door name, when its loose form matches exactly one door.
WITH unknown AS (
    SELECT door_name, count(DISTINCT passage_id) AS n_passages
    FROM passages
    WHERE door_name IS NOT NULL AND door_name NOT IN (SELECT door_name FROM sensors WHERE door_name IS NOT NULL)
    GROUP BY door_name
),
keyed AS (
    SELECT replace(lower(trim(replace(door_name, chr(160), ' '))), '_', '-') AS key,
           count(*) AS n_matches, min(door_name) AS catalog_door
    FROM sensors WHERE door_name IS NOT NULL GROUP BY 1
)
SELECT u.door_name,
       CASE WHEN k.n_matches = 1 THEN k.catalog_door END AS suggested_door,
       CAST(coalesce(k.n_matches, 0) AS INTEGER) AS n_matches,
       u.n_passages
FROM unknown u
LEFT JOIN keyed k ON k.key = replace(lower(trim(replace(u.door_name, chr(160), ' '))), '_', '-')
