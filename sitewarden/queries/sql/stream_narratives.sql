SELECT * FROM reassemble_narratives
JOIN (SELECT activity_nr, citation_id, max(load_dt) AS last_load_dt
      FROM violation_gen_duty_std GROUP BY ALL) USING (activity_nr, citation_id)
