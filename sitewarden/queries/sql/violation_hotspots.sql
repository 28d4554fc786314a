WITH RECURSIVE point AS (
    SELECT [lon, lat] AS spot, count(*) AS inspections
    FROM geocode_inspections JOIN violation_total USING (activity_nr) GROUP BY spot
), near AS (
    SELECT [lon, lat] AS spot, [other_lon, other_lat] AS other FROM point_pair
    WHERE metres <= 500 AND [lon, lat] IN (SELECT spot FROM point)
      AND [other_lon, other_lat] IN (SELECT spot FROM point)
), core AS (
    SELECT spot FROM near GROUP BY spot HAVING count(*) >= 5
), reach AS (
    SELECT spot, spot AS origin FROM core
    UNION
    SELECT other, origin FROM reach JOIN core USING (spot) JOIN near USING (spot)
)
SELECT spot[1] AS lon, spot[2] AS lat,
       CASE WHEN spot IN (FROM core) THEN 'core'
            WHEN count(origin) > 0 THEN 'border' ELSE 'noise' END AS point_role,
       min(origin)[1] AS cluster_lon, min(origin)[2] AS cluster_lat, inspections
FROM point LEFT JOIN reach USING (spot) GROUP BY spot, inspections
