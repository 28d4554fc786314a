SELECT standard, standard_paragraph, legacy_paragraph, count(*) AS violations,
       CASE WHEN legacy_paragraph IN (SELECT standard_paragraph FROM catalog_row) THEN 'wrong_rule'
            WHEN standard_paragraph IN (SELECT standard_paragraph FROM catalog_row) THEN 'lost_rule'
            ELSE 'no_rule' END AS effect
FROM violation JOIN rewritten_code USING (standard)
WHERE standard_paragraph <> legacy_paragraph
GROUP BY standard, standard_paragraph, legacy_paragraph
