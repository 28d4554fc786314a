SELECT activity_nr, citation_id, standard, standard_paragraph FROM coded_violation
