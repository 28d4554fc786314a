WITH run AS (
    SELECT * FROM (VALUES ('OR'), ('CA')) state (site_state),
                  (VALUES (1, DATE '2019-10-01'), (2, DATE '9999-12-31')) night (run_nr, day)
), seen AS (
    SELECT r.site_state, run_nr, activity_nr, address_key
    FROM addressed_version v JOIN run r ON load_dt < day
    QUALIFY row_number() OVER (
                PARTITION BY r.site_state, run_nr, activity_nr ORDER BY load_dt DESC) = 1
        AND v.site_state = r.site_state AND open_date > DATE '2019-01-01'
), unseen AS (
    SELECT * FROM seen s WHERE NOT EXISTS (
        FROM seen e
        WHERE e.site_state = s.site_state AND e.run_nr < s.run_nr
          AND e.activity_nr >= s.activity_nr)
)
SELECT site_state, DATE '2019-01-01' AS opened_after, run_nr, count(activity_nr) AS reported,
       count(lon) AS located,
       max(max(activity_nr)) OVER (PARTITION BY site_state ORDER BY run_nr) AS top
FROM run LEFT JOIN unseen USING (site_state, run_nr) LEFT JOIN known_point USING (address_key)
GROUP BY site_state, run_nr
