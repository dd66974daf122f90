-- Daily visits and receipts of each store, with the share of visits that ended in a sale.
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
)
SELECT *, sum(n_receipts) FILTER (WHERE conversion IS NOT NULL) OVER (PARTITION BY store_id)
          / sum(visits) FILTER (WHERE conversion IS NOT NULL) OVER (PARTITION BY store_id) AS baseline
FROM shares
