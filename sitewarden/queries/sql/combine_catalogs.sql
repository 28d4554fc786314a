SELECT part_title, standard_paragraph, standard_number, subpart, paragraph_text, subpart_title,
       part_number, standard_title, source,
       count(*) OVER (PARTITION BY standard_paragraph) AS candidates
FROM catalog_row
WHERE standard_paragraph IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY standard_paragraph
    ORDER BY source, paragraph_text IS NULL, part_title NULLS FIRST, standard_number NULLS FIRST,
             subpart NULLS FIRST, paragraph_text NULLS FIRST, subpart_title NULLS FIRST,
             part_number NULLS FIRST, standard_title NULLS FIRST) = 1
