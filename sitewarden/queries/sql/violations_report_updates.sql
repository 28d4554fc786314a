WITH earlier AS (
    SELECT DISTINCT activity_nr FROM violation JOIN early_report USING (activity_nr)
    WHERE load_dt < DATE '2019-10-01'
), revised AS (
    SELECT activity_nr FROM violations_report WHERE load_dt >= DATE '2019-10-01'
    UNION
    SELECT activity_nr
    FROM violations_report JOIN violation_gen_duty_std l USING (activity_nr, citation_id)
    WHERE l.load_dt >= DATE '2019-10-01' AND l.line_text IS NOT NULL
)
SELECT 'added' AS change_type, * FROM violations_report ANTI JOIN earlier USING (activity_nr)
UNION ALL BY NAME
SELECT 'changed' AS change_type, *
FROM violations_report SEMI JOIN earlier USING (activity_nr) SEMI JOIN revised USING (activity_nr)
UNION ALL BY NAME
SELECT 'removed' AS change_type, * FROM earlier ANTI JOIN violations_report USING (activity_nr)
