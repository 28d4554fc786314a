WITH dated AS (
    SELECT *, date_trunc('month', open_date)::DATE AS month_start FROM violation_counts
    WHERE site_state IS NOT NULL AND open_date IS NOT NULL
), calendar AS (
    SELECT site_state,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM dated GROUP BY site_state
), series AS (
    SELECT site_state, month_start, count(activity_nr) AS inspections,
           coalesce(sum(violations), 0)::BIGINT AS violations
    FROM calendar LEFT JOIN dated USING (site_state, month_start) GROUP BY ALL
)
SELECT *, sum(inspections) OVER last_year::BIGINT AS inspections_12m,
       sum(violations) OVER last_year / nullif(inspections_12m, 0)
           AS violations_per_inspection_12m,
       lag(inspections, 12) OVER (PARTITION BY site_state ORDER BY month_start)
           AS inspections_year_before
FROM series
WINDOW last_year AS (PARTITION BY site_state ORDER BY month_start ROWS 11 PRECEDING)
