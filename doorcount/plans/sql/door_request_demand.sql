-- Catalog doors ranked by the number of requests naming them.
WITH curated AS (
    SELECT door_name, open_date, hour, visits_nb, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY door_name, open_date, hour ORDER BY loaded_at DESC) AS rn
        FROM readings
        WHERE hour BETWEEN 8 AND 19 AND isodow(open_date) <> 7
    ) WHERE rn = 1
),
validated AS (
    SELECT r.*, CASE
        WHEN regexp_full_match(r.open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}') AND substr(r.open_date, 1, 4) <> '0000'
            THEN CAST(try_strptime(replace(r.open_date, '-', ''), '%Y%m%d') AS DATE)
        WHEN (regexp_full_match(r.open_date, '[0-9]{4}-W[0-9]{2}(-[1-7])?') OR regexp_full_match(r.open_date, '[0-9]{4}W[0-9]{2}[1-7]?'))
             AND substr(r.open_date, 1, 4) <> '0000'
             AND TRY_CAST(regexp_extract(r.open_date, 'W([0-9]{2})', 1) AS INTEGER) >= 1
             AND isoyear(make_date(TRY_CAST(substr(r.open_date, 1, 4) AS INTEGER), 1, 4)
                         - CAST(isodow(make_date(TRY_CAST(substr(r.open_date, 1, 4) AS INTEGER), 1, 4)) - 1 AS INTEGER)
                         + 7 * (TRY_CAST(regexp_extract(r.open_date, 'W([0-9]{2})', 1) AS INTEGER) - 1)
                         + (coalesce(TRY_CAST(nullif(regexp_extract(r.open_date, 'W[0-9]{2}-?([1-7])$', 1), '') AS INTEGER), 1) - 1))
                 = TRY_CAST(substr(r.open_date, 1, 4) AS INTEGER)
             AND make_date(TRY_CAST(substr(r.open_date, 1, 4) AS INTEGER), 1, 4)
                 - CAST(isodow(make_date(TRY_CAST(substr(r.open_date, 1, 4) AS INTEGER), 1, 4)) - 1 AS INTEGER)
                 + 7 * (TRY_CAST(regexp_extract(r.open_date, 'W([0-9]{2})', 1) AS INTEGER) - 1)
                 + (coalesce(TRY_CAST(nullif(regexp_extract(r.open_date, 'W[0-9]{2}-?([1-7])$', 1), '') AS INTEGER), 1) - 1) <= DATE '9999-12-31'
            THEN make_date(TRY_CAST(substr(r.open_date, 1, 4) AS INTEGER), 1, 4)
                 - CAST(isodow(make_date(TRY_CAST(substr(r.open_date, 1, 4) AS INTEGER), 1, 4)) - 1 AS INTEGER)
                 + 7 * (TRY_CAST(regexp_extract(r.open_date, 'W([0-9]{2})', 1) AS INTEGER) - 1)
                 + (coalesce(TRY_CAST(nullif(regexp_extract(r.open_date, 'W[0-9]{2}-?([1-7])$', 1), '') AS INTEGER), 1) - 1)
    END AS parsed_date,
           r.door_name IN (SELECT door_name FROM sensors WHERE door_name IS NOT NULL) AS known
    FROM requests r
),
outcome AS (
    SELECT request_id, door_name, open_date, parsed_date, requested_at,
           CASE WHEN door_name IS NULL OR open_date IS NULL THEN 'missing_parameter'
                WHEN NOT coalesce(known, false) THEN 'unknown_door'
                WHEN parsed_date IS NULL THEN 'bad_date'
                WHEN isodow(parsed_date) = 7 THEN 'closed_day'
                ELSE 'ok' END AS status,
           CASE WHEN door_name IS NULL OR open_date IS NULL THEN 'Missing door_name or open_date'
                WHEN NOT coalesce(known, false) THEN 'The door ' || door_name || ' does not exist in the database'
                WHEN parsed_date IS NULL THEN 'Error on input date ' || open_date || ', date format is yyyy-mm-dd'
                WHEN isodow(parsed_date) = 7 THEN 'Error, weekday selected is a Sunday, no data provided'
                ELSE 'Successfully fetched visits for the day ' || open_date || ' and the ' || door_name || ' door' END AS message
    FROM validated
),
nested AS (
    SELECT door_name, open_date, list({'hour': hour, 'visits_nb': visits_nb} ORDER BY hour) AS datas
    FROM curated GROUP BY ALL
),
served AS (
    SELECT o.request_id, o.door_name, o.open_date, o.parsed_date, o.requested_at,
           CASE WHEN o.status = 'ok' AND n.datas IS NULL THEN 'no_data' ELSE o.status END AS status,
           CAST(CASE WHEN o.status = 'ok' AND n.datas IS NULL THEN 404
                     WHEN o.status = 'ok' THEN 200
                     WHEN o.status = 'missing_parameter' THEN 422 ELSE 400 END AS INTEGER) AS response_code,
           CASE WHEN o.status = 'ok' AND n.datas IS NULL
                THEN 'No readings for the day ' || o.open_date || ' and the ' || o.door_name || ' door'
                ELSE o.message END AS message,
           CASE WHEN o.status = 'ok' THEN n.datas END AS datas
    FROM outcome o
    LEFT JOIN nested n ON n.door_name = o.door_name AND n.open_date = o.parsed_date
)
SELECT door_name, any_value(store_id) AS store_id, n_requests, n_ok, n_dates,
       CAST(rank() OVER (ORDER BY n_requests DESC) AS INTEGER) AS demand_rank
FROM (
    SELECT v.door_name, s.store_id, count(*) AS n_requests,
           count(*) FILTER (WHERE v.status = 'ok') AS n_ok,
           count(DISTINCT v.parsed_date) AS n_dates
    FROM served v JOIN sensors s ON s.door_name = v.door_name
    GROUP BY v.door_name, s.store_id
) GROUP BY door_name, n_requests, n_ok, n_dates
