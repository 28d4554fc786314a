WITH seen AS (
    SELECT run_nr, activity_nr, address_key, in_scope
    FROM addressed_version
    JOIN (VALUES (1, DATE '2019-07-01'), (2, DATE '2019-11-01'), (3, DATE '9999-12-31'))
         run (run_nr, day) ON load_dt < day
    QUALIFY row_number() OVER (PARTITION BY run_nr, activity_nr ORDER BY load_dt DESC) = 1
)
SELECT activity_nr, run_nr, address, lon, lat
FROM seen s JOIN known_point USING (address_key)
WHERE in_scope AND NOT EXISTS (
    FROM seen e WHERE e.in_scope AND e.run_nr < s.run_nr AND e.activity_nr >= s.activity_nr)
