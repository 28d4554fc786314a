WITH victim AS (
    SELECT summary_nr, min(activity_nr) AS activity_nr,
           count(*) FILTER (degree_of_inj = 1) > 0 AS died,
           count(*) FILTER (degree_of_inj = 2) > 0 AS in_hospital
    FROM accident_injury LEFT JOIN current_inspection ON activity_nr = rel_insp_nr
    WHERE summary_nr IS NOT NULL AND injury_line_nr IS NOT NULL
    GROUP BY summary_nr, injury_line_nr
), placed AS (
    SELECT v.*, i.site_state, left(naics_code, 2) AS sector, year(event_date)::INT AS event_year,
           violations, penalty,
           -- One of the dead stands for their inspection in each group.
           died AND activity_nr IS NOT NULL
               AND row_number() OVER (PARTITION BY activity_nr, event_year, died) = 1 AS stands
    FROM victim v
    LEFT JOIN current_inspection i USING (activity_nr)
    LEFT JOIN violation_counts USING (activity_nr)
    LEFT JOIN current_accident USING (summary_nr)
)
SELECT site_state, sector, event_year, count(*) AS victims,
       count(DISTINCT summary_nr) AS accidents, count(*) FILTER (died) AS deaths,
       count(*) FILTER (in_hospital AND NOT died) AS hospitalized,
       count(*) FILTER (stands) AS fatal_inspections,
       count(*) FILTER (stands AND violations = 0) AS uncited_fatal_inspections,
       coalesce(sum(penalty) FILTER (stands), 0)::DECIMAL(22, 2) AS fatal_penalty
FROM placed GROUP BY ALL
