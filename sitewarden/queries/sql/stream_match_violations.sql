WITH publication AS (
    SELECT * FROM inspection
    QUALIFY row_number() OVER (PARTITION BY activity_nr ORDER BY load_dt) = 1
)
SELECT activity_nr, citation_id, standard, estab_name, site_state,
       (v.load_dt::DATE - p.load_dt::DATE)::INT AS lag_days
FROM violation v JOIN publication p USING (activity_nr)
WHERE v.load_dt BETWEEN p.load_dt - INTERVAL 30 DAY AND p.load_dt + INTERVAL 180 DAY
