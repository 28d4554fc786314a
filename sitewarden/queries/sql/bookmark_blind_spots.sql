WITH today AS (
    SELECT * FROM violation_counts WHERE site_state = 'OR' AND open_date > DATE '2019-01-01'
)
SELECT activity_nr,
       CASE WHEN e.violations IS NULL THEN 'never_reported'
            WHEN t.violations IS NULL THEN 'left_scope' ELSE 'count_changed' END AS problem,
       e.violations AS reported_violations, t.violations AS current_violations
FROM early_report e FULL JOIN today t USING (activity_nr)
WHERE activity_nr <= (SELECT max(activity_nr) FROM early_report)
  AND e.violations IS DISTINCT FROM t.violations
