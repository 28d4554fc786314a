-- The latest version of each inspection.
SELECT * FROM inspection
QUALIFY row_number() OVER (PARTITION BY activity_nr ORDER BY load_dt DESC) = 1
