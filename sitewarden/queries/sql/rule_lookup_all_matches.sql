WITH wording AS (
    SELECT *, count(*) OVER (PARTITION BY standard_paragraph) AS matches FROM catalog_row
)
SELECT activity_nr, citation_id, standard_paragraph, source, paragraph_text,
       coalesce(matches, 0) AS match_count
FROM coded_violation LEFT JOIN wording USING (standard_paragraph)
