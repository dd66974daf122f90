-- Every export row with is_closed for Sundays.
SELECT *, isodow(open_date) = 7 AS is_closed FROM readings
