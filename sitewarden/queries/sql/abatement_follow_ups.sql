WITH site AS (
    SELECT * FROM addressed_inspection WHERE site_address <> '' AND open_date IS NOT NULL
), deadline AS (
    SELECT activity_nr, address_key, open_date, count(*) AS grave_violations,
           max(abate_date) AS abate_by
    FROM violation JOIN site USING (activity_nr)
    WHERE viol_type IN ('S', 'R', 'W') AND abate_date IS NOT NULL GROUP BY ALL
)
SELECT d.activity_nr, d.address_key, grave_violations, abate_by,
       s.activity_nr AS next_activity_nr, (s.open_date - abate_by)::INT AS days_after
FROM deadline d LEFT JOIN site s
  ON s.address_key = d.address_key AND s.open_date > abate_by AND s.open_date > d.open_date
QUALIFY row_number() OVER (PARTITION BY d.activity_nr ORDER BY s.open_date, s.activity_nr) = 1
