WITH dated (table_name, day, load_dt) AS (
    SELECT 'accident', event_date, load_dt FROM accident
    UNION ALL SELECT 'inspection', open_date, load_dt FROM inspection
    UNION ALL SELECT 'violation', issuance_date, load_dt FROM violation
    UNION ALL SELECT 'violation_event', hist_date, load_dt FROM violation_event
)
SELECT table_name, year(day)::INT AS record_year, count(*) AS published_rows,
       count(*) FILTER (load_dt::DATE - day > 30) AS late_rows,
       avg(load_dt::DATE - day) AS mean_lag_days, max(load_dt::DATE - day)::INT AS max_lag_days
FROM dated WHERE day IS NOT NULL GROUP BY ALL
