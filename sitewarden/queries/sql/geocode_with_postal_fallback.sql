WITH centre AS (
    SELECT right(address_key, 6) AS ending, avg(lon) AS lon, avg(lat) AS lat
    FROM known_point GROUP BY ending
)
SELECT activity_nr,
       CASE WHEN p.lon IS NOT NULL THEN 'address'
            WHEN c.lon IS NOT NULL THEN 'postal' ELSE 'none' END AS match_level,
       coalesce(p.lon, c.lon) AS lon, coalesce(p.lat, c.lat) AS lat
FROM addressed_inspection
LEFT JOIN known_point p USING (address_key)
LEFT JOIN centre c ON ending = ',' || nullif(postal, '')[:5]
