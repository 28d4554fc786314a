SELECT summary_nr, event_date, event_desc, fatality IS NOT DISTINCT FROM 'X' AS fatal,
       (SELECT string_agg(regexp_replace(l.abstract_text, '\r\n|\r|\n', ' ', 'g'), ' '
                          ORDER BY line_nr NULLS LAST, l.abstract_text)
        FROM accident_abstract l WHERE l.summary_nr = a.summary_nr) AS abstract_text,
       (SELECT count(DISTINCT injury_line_nr) FROM accident_injury i
        WHERE i.summary_nr = a.summary_nr) AS injured,
       (SELECT count(DISTINCT injury_line_nr) FROM accident_injury i
        WHERE i.summary_nr = a.summary_nr AND degree_of_inj = 1) AS deaths,
       (SELECT count(DISTINCT rel_insp_nr) FROM accident_injury i
        WHERE i.summary_nr = a.summary_nr) AS inspections,
       (SELECT count(citation_id)
        FROM violation JOIN (SELECT DISTINCT summary_nr, rel_insp_nr FROM accident_injury) i
          ON rel_insp_nr = activity_nr
        WHERE i.summary_nr = a.summary_nr) AS violations
FROM current_accident a
