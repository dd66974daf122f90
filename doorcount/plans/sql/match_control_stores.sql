-- The five stores whose daily visits correlate best with each store's.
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
sums AS (
    SELECT a.store_id, b.store_id AS control_store_id, count(*) AS n, sum(a.visits) AS x, sum(b.visits) AS y,
           sum(a.visits * b.visits) AS xy, sum(a.visits * a.visits) AS xx, sum(b.visits * b.visits) AS yy
    FROM visits a JOIN visits b ON a.open_date = b.open_date AND a.store_id <> b.store_id GROUP BY ALL
),
pairs AS (
    SELECT store_id, control_store_id, x / y AS level_ratio,
           round(CAST(n * xy - x * y AS DOUBLE) / sqrt(CAST(n * xx - x * x AS DOUBLE) * CAST(n * yy - y * y AS DOUBLE)), 9) AS correlation
    FROM sums WHERE n * xx > x * x AND n * yy > y * y
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY correlation DESC, control_store_id) AS INTEGER) AS rank FROM pairs
)
SELECT store_id, rank, control_store_id, correlation, level_ratio FROM ranked WHERE rank <= 5
