SELECT DISTINCT activity_nr, citation_id, standard, standard_paragraph, standard_title,
       paragraph_text
FROM coded_violation LEFT JOIN combine_catalogs USING (standard_paragraph)
WHERE activity_nr IS NOT NULL AND citation_id IS NOT NULL
