-- Every export row with visits rounded half to even.
SELECT door_name, open_date, hour, round_even(visits_nb, 0) AS visits_nb, loaded_at FROM readings
