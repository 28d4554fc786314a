SELECT activity_nr, p.address, lon, lat, 'POINT (' || lon || ' ' || lat || ')' AS geometry
FROM addressed_inspection JOIN known_point p USING (address_key)
