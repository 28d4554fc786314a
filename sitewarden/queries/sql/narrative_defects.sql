WITH line AS (
    SELECT *, CASE WHEN line_nr >= 1 THEN line_nr END AS number,
           count(DISTINCT line_text) OVER (PARTITION BY activity_nr, citation_id, line_nr) AS texts
    FROM violation_gen_duty_std WHERE activity_nr IS NOT NULL AND citation_id IS NOT NULL
)
SELECT activity_nr, citation_id,
       coalesce(max(number), 0) - count(DISTINCT number) FILTER (texts > 0) AS missing_lines,
       count(number) - count(DISTINCT number) AS repeated_lines,
       count(DISTINCT number) FILTER (texts > 1) AS conflicting_lines,
       count(*) - count(number) AS unnumbered_lines
FROM line GROUP BY activity_nr, citation_id
HAVING missing_lines + repeated_lines + conflicting_lines + unnumbered_lines > 0
