SELECT activity_nr,
       CASE WHEN e.violations IS NULL THEN 'added'
            WHEN r.violations IS NULL THEN 'removed' ELSE 'recounted' END AS change_type,
       e.violations AS old_violations, r.violations AS new_violations
FROM early_report e FULL JOIN inspections_report r USING (activity_nr)
WHERE e.violations IS DISTINCT FROM r.violations
