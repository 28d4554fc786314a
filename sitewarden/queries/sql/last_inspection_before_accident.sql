WITH earlier AS (
    SELECT summary_nr, rel_insp_nr, event_date, p.activity_nr, p.open_date
    FROM accident_injury
    JOIN current_accident USING (summary_nr)
    JOIN addressed_inspection own ON own.activity_nr = rel_insp_nr
    LEFT JOIN addressed_inspection p
      ON p.address_key = own.address_key AND p.site_address <> '' AND own.site_address <> ''
     AND p.activity_nr <> rel_insp_nr AND p.open_date < event_date
    QUALIFY row_number() OVER (PARTITION BY summary_nr, rel_insp_nr
                               ORDER BY p.open_date DESC, p.activity_nr DESC) = 1
)
SELECT summary_nr, rel_insp_nr, event_date, activity_nr AS prior_activity_nr,
       (event_date - earlier.open_date)::INT AS days_before, violations AS prior_violations
FROM earlier LEFT JOIN violation_counts USING (activity_nr)
