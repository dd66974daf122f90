-- Request date texts parsed as the service accepts them.
SELECT request_id, open_date, CASE
        WHEN regexp_full_match(open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}') AND substr(open_date, 1, 4) <> '0000'
            THEN CAST(try_strptime(replace(open_date, '-', ''), '%Y%m%d') AS DATE)
        WHEN (regexp_full_match(open_date, '[0-9]{4}-W[0-9]{2}(-[1-7])?') OR regexp_full_match(open_date, '[0-9]{4}W[0-9]{2}[1-7]?'))
             AND substr(open_date, 1, 4) <> '0000'
             AND TRY_CAST(regexp_extract(open_date, 'W([0-9]{2})', 1) AS INTEGER) >= 1
             AND isoyear(make_date(TRY_CAST(substr(open_date, 1, 4) AS INTEGER), 1, 4)
                         - CAST(isodow(make_date(TRY_CAST(substr(open_date, 1, 4) AS INTEGER), 1, 4)) - 1 AS INTEGER)
                         + 7 * (TRY_CAST(regexp_extract(open_date, 'W([0-9]{2})', 1) AS INTEGER) - 1)
                         + (coalesce(TRY_CAST(nullif(regexp_extract(open_date, 'W[0-9]{2}-?([1-7])$', 1), '') AS INTEGER), 1) - 1))
                 = TRY_CAST(substr(open_date, 1, 4) AS INTEGER)
             AND make_date(TRY_CAST(substr(open_date, 1, 4) AS INTEGER), 1, 4)
                 - CAST(isodow(make_date(TRY_CAST(substr(open_date, 1, 4) AS INTEGER), 1, 4)) - 1 AS INTEGER)
                 + 7 * (TRY_CAST(regexp_extract(open_date, 'W([0-9]{2})', 1) AS INTEGER) - 1)
                 + (coalesce(TRY_CAST(nullif(regexp_extract(open_date, 'W[0-9]{2}-?([1-7])$', 1), '') AS INTEGER), 1) - 1) <= DATE '9999-12-31'
            THEN make_date(TRY_CAST(substr(open_date, 1, 4) AS INTEGER), 1, 4)
                 - CAST(isodow(make_date(TRY_CAST(substr(open_date, 1, 4) AS INTEGER), 1, 4)) - 1 AS INTEGER)
                 + 7 * (TRY_CAST(regexp_extract(open_date, 'W([0-9]{2})', 1) AS INTEGER) - 1)
                 + (coalesce(TRY_CAST(nullif(regexp_extract(open_date, 'W[0-9]{2}-?([1-7])$', 1), '') AS INTEGER), 1) - 1)
    END AS parsed_date FROM requests
