-- Every violation with its catalog paragraph and its section.
SELECT v.*, r.standard_paragraph, nullif(split_part(r.standard_paragraph, '(', 1), '') AS section
FROM violation v LEFT JOIN rewritten_code r USING (standard)
