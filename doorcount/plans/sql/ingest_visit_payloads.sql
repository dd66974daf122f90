-- Readings store from the envelopes: latest fetch per slot.
WITH env AS (
    SELECT fetch_id, fetched_at, value, j,
           j IS NOT NULL AND json_type(j) = 'OBJECT' AS complete
    FROM (SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM visit_payloads)
),
checked AS (
    SELECT *,
           complete AND json_type(j -> 'responseCode') IN ('UBIGINT', 'BIGINT')
               AND CAST(j ->> 'responseCode' AS BIGINT) = 200
               AND json_type(j -> 'sensor_visits' -> 'door_name') = 'VARCHAR'
               AND (CASE
        WHEN regexp_full_match((j -> 'sensor_visits' ->> 'open_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}') AND substr((j -> 'sensor_visits' ->> 'open_date'), 1, 4) <> '0000'
            THEN CAST(try_strptime(replace((j -> 'sensor_visits' ->> 'open_date'), '-', ''), '%Y%m%d') AS DATE)
        WHEN (regexp_full_match((j -> 'sensor_visits' ->> 'open_date'), '[0-9]{4}-W[0-9]{2}(-[1-7])?') OR regexp_full_match((j -> 'sensor_visits' ->> 'open_date'), '[0-9]{4}W[0-9]{2}[1-7]?'))
             AND substr((j -> 'sensor_visits' ->> 'open_date'), 1, 4) <> '0000'
             AND TRY_CAST(regexp_extract((j -> 'sensor_visits' ->> 'open_date'), 'W([0-9]{2})', 1) AS INTEGER) >= 1
             AND isoyear(make_date(TRY_CAST(substr((j -> 'sensor_visits' ->> 'open_date'), 1, 4) AS INTEGER), 1, 4)
                         - CAST(isodow(make_date(TRY_CAST(substr((j -> 'sensor_visits' ->> 'open_date'), 1, 4) AS INTEGER), 1, 4)) - 1 AS INTEGER)
                         + 7 * (TRY_CAST(regexp_extract((j -> 'sensor_visits' ->> 'open_date'), 'W([0-9]{2})', 1) AS INTEGER) - 1)
                         + (coalesce(TRY_CAST(nullif(regexp_extract((j -> 'sensor_visits' ->> 'open_date'), 'W[0-9]{2}-?([1-7])$', 1), '') AS INTEGER), 1) - 1))
                 = TRY_CAST(substr((j -> 'sensor_visits' ->> 'open_date'), 1, 4) AS INTEGER)
             AND make_date(TRY_CAST(substr((j -> 'sensor_visits' ->> 'open_date'), 1, 4) AS INTEGER), 1, 4)
                 - CAST(isodow(make_date(TRY_CAST(substr((j -> 'sensor_visits' ->> 'open_date'), 1, 4) AS INTEGER), 1, 4)) - 1 AS INTEGER)
                 + 7 * (TRY_CAST(regexp_extract((j -> 'sensor_visits' ->> 'open_date'), 'W([0-9]{2})', 1) AS INTEGER) - 1)
                 + (coalesce(TRY_CAST(nullif(regexp_extract((j -> 'sensor_visits' ->> 'open_date'), 'W[0-9]{2}-?([1-7])$', 1), '') AS INTEGER), 1) - 1) <= DATE '9999-12-31'
            THEN make_date(TRY_CAST(substr((j -> 'sensor_visits' ->> 'open_date'), 1, 4) AS INTEGER), 1, 4)
                 - CAST(isodow(make_date(TRY_CAST(substr((j -> 'sensor_visits' ->> 'open_date'), 1, 4) AS INTEGER), 1, 4)) - 1 AS INTEGER)
                 + 7 * (TRY_CAST(regexp_extract((j -> 'sensor_visits' ->> 'open_date'), 'W([0-9]{2})', 1) AS INTEGER) - 1)
                 + (coalesce(TRY_CAST(nullif(regexp_extract((j -> 'sensor_visits' ->> 'open_date'), 'W[0-9]{2}-?([1-7])$', 1), '') AS INTEGER), 1) - 1)
    END) IS NOT NULL
               AND json_type(j -> 'sensor_visits' -> 'datas') = 'ARRAY' AS accepted
    FROM env
),
elements AS (
    SELECT fetch_id, fetched_at,
           j -> 'sensor_visits' ->> 'door_name' AS door_name,
           j -> 'sensor_visits' ->> 'open_date' AS open_date_text,
           unnest(CAST(j -> 'sensor_visits' -> 'datas' AS JSON[])) AS elem,
           generate_subscripts(CAST(j -> 'sensor_visits' -> 'datas' AS JSON[]), 1) AS pos
    FROM checked WHERE coalesce(accepted, false)
),
flat AS (
    SELECT fetch_id, fetched_at, door_name, CASE
        WHEN regexp_full_match(open_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}') AND substr(open_date_text, 1, 4) <> '0000'
            THEN CAST(try_strptime(replace(open_date_text, '-', ''), '%Y%m%d') AS DATE)
        WHEN (regexp_full_match(open_date_text, '[0-9]{4}-W[0-9]{2}(-[1-7])?') OR regexp_full_match(open_date_text, '[0-9]{4}W[0-9]{2}[1-7]?'))
             AND substr(open_date_text, 1, 4) <> '0000'
             AND TRY_CAST(regexp_extract(open_date_text, 'W([0-9]{2})', 1) AS INTEGER) >= 1
             AND isoyear(make_date(TRY_CAST(substr(open_date_text, 1, 4) AS INTEGER), 1, 4)
                         - CAST(isodow(make_date(TRY_CAST(substr(open_date_text, 1, 4) AS INTEGER), 1, 4)) - 1 AS INTEGER)
                         + 7 * (TRY_CAST(regexp_extract(open_date_text, 'W([0-9]{2})', 1) AS INTEGER) - 1)
                         + (coalesce(TRY_CAST(nullif(regexp_extract(open_date_text, 'W[0-9]{2}-?([1-7])$', 1), '') AS INTEGER), 1) - 1))
                 = TRY_CAST(substr(open_date_text, 1, 4) AS INTEGER)
             AND make_date(TRY_CAST(substr(open_date_text, 1, 4) AS INTEGER), 1, 4)
                 - CAST(isodow(make_date(TRY_CAST(substr(open_date_text, 1, 4) AS INTEGER), 1, 4)) - 1 AS INTEGER)
                 + 7 * (TRY_CAST(regexp_extract(open_date_text, 'W([0-9]{2})', 1) AS INTEGER) - 1)
                 + (coalesce(TRY_CAST(nullif(regexp_extract(open_date_text, 'W[0-9]{2}-?([1-7])$', 1), '') AS INTEGER), 1) - 1) <= DATE '9999-12-31'
            THEN make_date(TRY_CAST(substr(open_date_text, 1, 4) AS INTEGER), 1, 4)
                 - CAST(isodow(make_date(TRY_CAST(substr(open_date_text, 1, 4) AS INTEGER), 1, 4)) - 1 AS INTEGER)
                 + 7 * (TRY_CAST(regexp_extract(open_date_text, 'W([0-9]{2})', 1) AS INTEGER) - 1)
                 + (coalesce(TRY_CAST(nullif(regexp_extract(open_date_text, 'W[0-9]{2}-?([1-7])$', 1), '') AS INTEGER), 1) - 1)
    END AS open_date, open_date_text,
           CAST(elem ->> 'hour' AS INTEGER) AS hour,
           CASE WHEN json_type(elem -> 'visits_nb') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(elem ->> 'visits_nb' AS DOUBLE) END AS visits_nb,
           pos
    FROM elements
    WHERE json_type(elem) = 'OBJECT' AND json_type(elem -> 'hour') IN ('UBIGINT', 'BIGINT')
),
latest AS (
    SELECT door_name, open_date, hour, visits_nb, fetch_id, fetched_at FROM (
        SELECT *, row_number() OVER (PARTITION BY door_name, open_date, hour
                                     ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn
        FROM flat) WHERE rn = 1
)
SELECT * FROM latest
