-- The latest version of each inspection with its address.
SELECT * FROM addressed_version
QUALIFY row_number() OVER (PARTITION BY activity_nr ORDER BY load_dt DESC) = 1
