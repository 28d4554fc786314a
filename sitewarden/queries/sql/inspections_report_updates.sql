SELECT CASE WHEN e.violations IS NULL THEN 'added'
            WHEN r.violations IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       activity_nr, r.* EXCLUDE (activity_nr)
FROM early_report e FULL JOIN inspections_report r USING (activity_nr)
WHERE e.violations IS DISTINCT FROM r.violations OR r.load_dt >= DATE '2019-10-01'
