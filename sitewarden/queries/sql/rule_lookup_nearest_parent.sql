WITH nearest AS (
    SELECT r.standard, c.standard_paragraph AS matched_paragraph, c.paragraph_text,
           len(string_split(r.standard_paragraph, '('))
               - len(string_split(c.standard_paragraph, '(')) AS levels_up
    FROM rewritten_code r JOIN combine_catalogs c
      ON split_part(r.standard_paragraph, '(', 1) = split_part(c.standard_paragraph, '(', 1)
     AND starts_with(r.standard_paragraph || '(', c.standard_paragraph || '(')
    QUALIFY row_number() OVER (PARTITION BY r.standard ORDER BY levels_up) = 1
)
SELECT activity_nr, citation_id, standard_paragraph, matched_paragraph,
       levels_up::INT AS levels_up, paragraph_text
FROM coded_violation LEFT JOIN nearest USING (standard)
