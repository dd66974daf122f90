-- Store-days outside one and a half quartile distances for their weekday.
WITH days AS (
    SELECT CAST(d AS DATE) AS open_date
    FROM range(DATE '2026-01-05', DATE '2026-03-30', INTERVAL 1 DAY) t(d)
    WHERE isodow(d) <> 7
),
counts AS (
    SELECT s.store_id, CAST(p.ts AS DATE) AS open_date, count(DISTINCT p.passage_id) AS n
    FROM passages p JOIN sensors s ON s.door_name = p.door_name
    WHERE hour(p.ts) BETWEEN 8 AND 19 GROUP BY ALL
),
visits AS (
    SELECT s.store_id, d.open_date, CAST(coalesce(c.n, 0) AS BIGINT) AS visits
    FROM (SELECT DISTINCT store_id FROM sensors) s CROSS JOIN days d
    LEFT JOIN counts c ON c.store_id = s.store_id AND c.open_date = d.open_date
),
ranges AS (
    SELECT store_id, isodow(open_date) AS weekday,
           quantile_cont(visits, 0.25) AS q1, quantile_cont(visits, 0.75) AS q3
    FROM visits GROUP BY ALL
),
judged AS (
    SELECT v.store_id, v.open_date, v.visits,
           q1 - 1.5 * (q3 - q1) AS usual_low, q3 + 1.5 * (q3 - q1) AS usual_high
    FROM visits v JOIN ranges r ON r.store_id = v.store_id AND r.weekday = isodow(v.open_date)
)
SELECT *, CASE WHEN visits < usual_low THEN 'low' ELSE 'high' END AS kind
FROM judged WHERE visits < usual_low OR visits > usual_high
