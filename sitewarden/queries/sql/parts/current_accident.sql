-- The latest version of each accident.
SELECT * FROM accident
QUALIFY row_number() OVER (PARTITION BY summary_nr ORDER BY load_dt DESC) = 1
