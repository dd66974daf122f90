-- Crossings while shops are closed, joined where they follow by at most 30 minutes.
WITH closed AS (
    SELECT DISTINCT p.passage_id, s.store_id, p.door_name, p.ts
    FROM passages p JOIN sensors s ON s.door_name = p.door_name
    WHERE isodow(p.ts) = 7 OR hour(p.ts) NOT BETWEEN 8 AND 19
),
marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY store_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
    FROM closed
),
numbered AS (
    SELECT *, sum(new) OVER (PARTITION BY store_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS incident FROM marked
)
SELECT store_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_passages,
       CAST(count(DISTINCT door_name) AS INTEGER) AS n_doors
FROM numbered GROUP BY store_id, incident
