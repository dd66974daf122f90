-- Weekly change in receipts of each store, over the weekdays with a conversion in both weeks.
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
sales AS (SELECT store_id, sale_date, any_value(n_receipts) AS n_receipts FROM store_receipts GROUP BY ALL),
shares AS (
    SELECT v.store_id, v.open_date, v.visits, s.n_receipts,
           CASE WHEN v.visits > 0 THEN s.n_receipts / v.visits END AS conversion
    FROM visits v LEFT JOIN sales s ON s.store_id = v.store_id AND s.sale_date = v.open_date
),
pairs AS (
    SELECT a.store_id, CAST(date_trunc('week', a.open_date) AS DATE) AS week_start,
           a.visits, b.visits AS prev_visits, a.n_receipts, b.n_receipts AS prev_receipts,
           a.conversion IS NOT NULL AND b.conversion IS NOT NULL AS ok
    FROM shares a JOIN shares b ON b.store_id = a.store_id AND b.open_date = a.open_date - 7
),
weeks AS (
    SELECT store_id, week_start, CAST(count(*) FILTER (WHERE ok) AS INTEGER) AS n_days,
           CAST(sum(visits) FILTER (WHERE ok) AS BIGINT) AS visits, CAST(sum(prev_visits) FILTER (WHERE ok) AS BIGINT) AS prev_visits,
           CAST(sum(n_receipts) FILTER (WHERE ok) AS BIGINT) AS n_receipts,
           CAST(sum(prev_receipts) FILTER (WHERE ok) AS BIGINT) AS prev_receipts
    FROM pairs GROUP BY ALL
)
SELECT *, round((visits - prev_visits) * prev_receipts / prev_visits, 9) AS traffic_effect,
       round(n_receipts - prev_receipts - (visits - prev_visits) * prev_receipts / prev_visits, 9) AS conversion_effect
FROM weeks
