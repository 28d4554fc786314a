SELECT v.* EXCLUDE (standard_paragraph, section), line_text, standard_paragraph, part_title,
       standard_number, subpart, paragraph_text, subpart_title, part_number, standard_title
FROM coded_violation v
LEFT JOIN reassemble_narratives USING (activity_nr, citation_id)
LEFT JOIN combine_catalogs USING (standard_paragraph)
WHERE activity_nr IN (SELECT activity_nr FROM addressed_inspection WHERE in_scope)
