WITH cited AS (
    SELECT coalesce(source, 'unmatched') AS source, part_number, subpart, standard_number,
           activity_nr, current_penalty
    FROM coded_violation LEFT JOIN combine_catalogs USING (standard_paragraph)
)
SELECT (4 - bit_count(grouping(source, part_number, subpart, standard_number)))::INT AS depth,
       source, part_number, subpart, standard_number, count(*) AS violations,
       count(DISTINCT activity_nr) AS inspections,
       coalesce(sum(current_penalty), 0)::DECIMAL(22, 2) AS penalty
FROM cited GROUP BY ROLLUP (source, part_number, subpart, standard_number)
