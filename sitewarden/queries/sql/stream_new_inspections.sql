SELECT activity_nr, estab_name, open_date, load_dt, coalesce(violations, 0) AS violations, lon, lat
FROM addressed_version
LEFT JOIN violation_total USING (activity_nr)
LEFT JOIN known_point USING (address_key)
WHERE in_scope
QUALIFY row_number() OVER (PARTITION BY activity_nr ORDER BY load_dt) = 1
