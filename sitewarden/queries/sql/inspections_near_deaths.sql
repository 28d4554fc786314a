WITH near AS (
    SELECT p.lon, p.lat, other_lon, other_lat, activity_nr AS other_nr, violations
    FROM point_pair p
    JOIN geocode_inspections g ON g.lon = other_lon AND g.lat = other_lat
    JOIN violation_counts USING (activity_nr)
    WHERE metres <= 1000
)
SELECT activity_nr, count(*) FILTER (other_nr <> activity_nr) AS nearby_inspections,
       count(DISTINCT (other_lon, other_lat)) FILTER (other_nr <> activity_nr) AS nearby_points,
       coalesce(sum(violations) FILTER (other_nr <> activity_nr), 0)::BIGINT AS nearby_violations
FROM geocode_inspections JOIN fatal_inspection USING (activity_nr) JOIN near USING (lon, lat)
GROUP BY activity_nr
