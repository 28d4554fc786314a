SELECT * FROM current_inspection
JOIN (SELECT activity_nr, min(load_dt) AS first_load_dt FROM inspection GROUP BY activity_nr)
USING (activity_nr)
