WITH citation AS (SELECT activity_nr || '/' || citation_id FROM violation),
checked (child_table, parent_table, link_key, linked) AS (
    SELECT 'violation', 'inspection', activity_nr::VARCHAR,
           activity_nr IN (SELECT activity_nr FROM inspection) FROM violation
    UNION ALL
    SELECT 'violation_gen_duty_std', 'violation', activity_nr || '/' || citation_id,
           activity_nr || '/' || citation_id IN (FROM citation) FROM violation_gen_duty_std
    UNION ALL
    SELECT 'violation_event', 'violation', activity_nr || '/' || citation_id,
           activity_nr || '/' || citation_id IN (FROM citation) FROM violation_event
    UNION ALL
    SELECT 'accident_abstract', 'accident', summary_nr::VARCHAR,
           summary_nr IN (SELECT summary_nr FROM accident) FROM accident_abstract
    UNION ALL
    SELECT 'accident_injury', 'accident', summary_nr::VARCHAR,
           summary_nr IN (SELECT summary_nr FROM accident) FROM accident_injury
    UNION ALL
    SELECT 'accident_injury', 'inspection', rel_insp_nr::VARCHAR,
           rel_insp_nr IN (SELECT activity_nr FROM inspection) FROM accident_injury
)
SELECT child_table, parent_table, count(*) AS child_rows,
       count(*) - count(link_key) AS null_key_rows,
       count(link_key) FILTER (linked IS NOT TRUE) AS orphan_rows,
       count(DISTINCT link_key) FILTER (linked IS NOT TRUE) AS orphan_keys
FROM checked GROUP BY child_table, parent_table
