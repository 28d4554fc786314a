SELECT site_state, year(open_date)::INT AS open_year, activity_nr, citation_id,
       v.standard_paragraph, line_text, source, standard_title, paragraph_text
FROM coded_violation v
JOIN current_inspection USING (activity_nr)
LEFT JOIN reassemble_narratives USING (activity_nr, citation_id)
LEFT JOIN combine_catalogs c
  ON c.standard_paragraph = v.standard_paragraph AND (source = 'federal' OR site_state = 'OR')
