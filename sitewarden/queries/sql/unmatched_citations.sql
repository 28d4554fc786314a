WITH unmatched AS (
    SELECT *, count(*) OVER (PARTITION BY standard) AS spelling_rows
    FROM coded_violation ANTI JOIN catalog_row USING (standard_paragraph)
)
SELECT standard_paragraph, count(*) AS violations, count(DISTINCT activity_nr) AS inspections,
       count(DISTINCT standard) AS spellings,
       first(standard ORDER BY spelling_rows DESC, standard) AS commonest_spelling,
       min(issuance_date) AS first_issued, max(issuance_date) AS last_issued
FROM unmatched GROUP BY standard_paragraph
