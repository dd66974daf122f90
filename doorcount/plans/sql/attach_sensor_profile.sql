-- Catalog parameters of each request's door, default fault rates filled.
SELECT r.request_id, r.door_name, s.door_name IS NOT NULL AS door_known, s.store_id,
       s.avg_door_passes, s.std_door_passes,
       CASE WHEN s.door_name IS NOT NULL THEN coalesce(s.pct_dysfunction, 0.05::DOUBLE) END AS pct_dysfunction,
       CASE WHEN s.door_name IS NOT NULL THEN coalesce(s.pct_breakdown, 0.015::DOUBLE) END AS pct_breakdown
FROM requests r LEFT JOIN sensors s ON s.door_name = r.door_name
