-- The great-circle distance of inspected points that lie in about the same latitude.
WITH point AS (SELECT DISTINCT lon, lat FROM geocode_inspections)
SELECT a.lon, a.lat, b.lon AS other_lon, b.lat AS other_lat,
       2 * 6371008.8 * asin(least(1, sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
       ))) AS metres
FROM point a JOIN point b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
