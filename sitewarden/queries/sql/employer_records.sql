WITH favourite AS (
    SELECT employer_key, section AS top_section
    FROM named_inspection JOIN coded_violation USING (activity_nr)
    WHERE section IS NOT NULL GROUP BY employer_key, section
    QUALIFY row_number() OVER (PARTITION BY employer_key ORDER BY count(*) DESC, section) = 1
)
SELECT employer_key, count(*) AS inspections, count(DISTINCT address_key) AS sites,
       coalesce(sum(violations), 0)::BIGINT AS violations,
       coalesce(sum(penalty), 0)::DECIMAL(22, 2) AS penalty, count(fatal) AS fatal_inspections,
       max(open_date) AS last_opened, top_section
FROM named_inspection
LEFT JOIN violation_total USING (activity_nr)
LEFT JOIN fatal_inspection USING (activity_nr)
LEFT JOIN favourite USING (employer_key)
WHERE employer_key IS NOT NULL GROUP BY employer_key, top_section
