SELECT activity_nr, citation_id,
       string_agg(regexp_replace(line_text, '\r\n|\r|\n', ' ', 'g'), ' '
                  ORDER BY line_nr NULLS LAST, line_text) AS line_text,
       count(line_text) AS line_count
FROM violation_gen_duty_std
WHERE activity_nr IS NOT NULL AND citation_id IS NOT NULL
GROUP BY activity_nr, citation_id
