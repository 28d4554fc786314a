WITH shaped AS (
    SELECT *, count(*) OVER (PARTITION BY standard) AS spelling_rows,
           if(standard LIKE 'OAR %', trim(split_part(standard[5:], '(', 1), ' '), standard) AS code
    FROM coded_violation LEFT JOIN combine_catalogs USING (standard_paragraph)
)
SELECT CASE WHEN coalesce(standard, '') = '' THEN 'missing'
            WHEN regexp_full_match(code, '19[0-9]{6}( [A-Z].*)?')
                THEN if(standard LIKE 'OAR %', 'federal_adopted_by_state', 'federal')
            WHEN regexp_matches(code, '^19[0-9]{6} ') THEN 'malformed_federal'
            WHEN standard LIKE 'OAR %' THEN 'state'
            WHEN standard = '5A0001' THEN 'general_duty' ELSE 'other' END AS shape,
       count(*) AS violations, count(DISTINCT standard) AS spellings,
       count(source) AS matched_violations, count(source) / count(*) AS matched_share,
       first(standard ORDER BY standard IS NULL, spelling_rows DESC, standard) AS commonest_spelling
FROM shaped GROUP BY shape
