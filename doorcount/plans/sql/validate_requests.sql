-- Outcome status, code and message of every request.
WITH validated AS (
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
)
SELECT request_id, door_name, open_date, parsed_date, status,
       CAST(CASE status WHEN 'ok' THEN 200 WHEN 'missing_parameter' THEN 422 ELSE 400 END AS INTEGER) AS response_code,
       message
FROM outcome
