WITH marked AS (
    SELECT *, (SELECT max(activity_nr) FROM early_report) AS previous_top FROM inspections_report
)
SELECT *, max(activity_nr) OVER () AS new_top
FROM marked WHERE previous_top IS NULL OR activity_nr > previous_top
