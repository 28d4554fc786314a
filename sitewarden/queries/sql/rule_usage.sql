SELECT c.standard_paragraph,
       count(*) FILTER (v.standard_paragraph = c.standard_paragraph) AS direct_violations,
       count(v.standard_paragraph) AS total_violations,
       count(DISTINCT v.activity_nr) AS inspections, max(v.issuance_date) AS last_issued
FROM combine_catalogs c LEFT JOIN coded_violation v
  ON split_part(v.standard_paragraph, '(', 1) = split_part(c.standard_paragraph, '(', 1)
 AND starts_with(v.standard_paragraph || '(', c.standard_paragraph || '(')
GROUP BY c.standard_paragraph
