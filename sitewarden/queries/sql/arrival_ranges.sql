WITH arrival AS (
    SELECT activity_nr, min(load_dt)::DATE AS load_day
    FROM addressed_version WHERE in_scope GROUP BY activity_nr
), spaced AS (
    SELECT *, activity_nr - lag(activity_nr) OVER upwards - 1 AS gap
    FROM arrival WINDOW upwards AS (PARTITION BY load_day ORDER BY activity_nr)
), cut AS (
    SELECT *, gap IS DISTINCT FROM 0 AND row_number() OVER widest <= 4 AS begins
    FROM spaced WINDOW widest AS (PARTITION BY load_day ORDER BY gap DESC NULLS FIRST, activity_nr)
), ranged AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY load_day ORDER BY activity_nr) AS place FROM cut
)
SELECT load_day, place::INT AS range_nr, min(activity_nr) AS first_nr,
       max(activity_nr) AS last_nr, max(gap) FILTER (begins) AS numbers_skipped
FROM ranged GROUP BY ALL
