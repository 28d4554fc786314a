SELECT section, standard_title, count(DISTINCT activity_nr) FILTER (fatal) AS fatal_inspections,
       count(DISTINCT activity_nr) AS inspections, fatal_inspections / inspections AS fatal_share,
       coalesce(sum(current_penalty) FILTER (fatal), 0)::DECIMAL(22, 2) AS fatal_penalty
FROM coded_violation
LEFT JOIN fatal_inspection USING (activity_nr)
LEFT JOIN combine_catalogs c ON c.standard_paragraph = section
WHERE section IS NOT NULL GROUP BY section, standard_title HAVING fatal_inspections > 0
