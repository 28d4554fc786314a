WITH zoomed AS (
    SELECT *, unnest([1, 8, 64]) AS cells_per_degree
    FROM geocode_inspections JOIN violation_counts USING (activity_nr)
)
SELECT cells_per_degree, floor(lon * cells_per_degree)::INT AS cell_x,
       floor(lat * cells_per_degree)::INT AS cell_y, count(*) AS inspections,
       count(DISTINCT (lon, lat)) AS points, sum(violations)::BIGINT AS violations,
       sum(penalty)::DECIMAL(22, 2) AS penalty
FROM zoomed GROUP BY ALL
