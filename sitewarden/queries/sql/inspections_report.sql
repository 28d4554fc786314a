SELECT i.*, coalesce(violations, 0) AS violations, address, lon, lat, geometry
FROM current_inspection i
LEFT JOIN violation_total USING (activity_nr)
LEFT JOIN geocode_inspections USING (activity_nr)
WHERE site_state = 'OR' AND open_date > DATE '2019-01-01'
