WITH outcome AS (
    SELECT naics_code[:2] AS sector, insp_type, violations, penalty
    FROM current_inspection JOIN violation_counts USING (activity_nr)
)
SELECT ['both', 'sector', 'type', 'all'][grouping(sector, insp_type) + 1] AS breakdown,
       sector, insp_type, count(*) AS inspections, avg((violations > 0)::INT) AS cited_share,
       sum(violations)::BIGINT AS violations,
       median(penalty::DOUBLE) FILTER (violations > 0) AS median_penalty
FROM outcome GROUP BY CUBE (sector, insp_type)
