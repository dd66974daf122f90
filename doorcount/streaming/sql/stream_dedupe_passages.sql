-- Each passage once, repeats of a delivery dropped.
SELECT DISTINCT passage_id, door_name, ts, received_at FROM passages
