-- The inspections that a report made on 2019-10-01 held, with their counts of that day.
WITH early AS (
    SELECT * FROM addressed_version WHERE load_dt < DATE '2019-10-01'
    QUALIFY row_number() OVER (PARTITION BY activity_nr ORDER BY load_dt DESC) = 1
)
SELECT e.activity_nr, count(v.citation_id) AS violations
FROM early e
LEFT JOIN violation v ON v.activity_nr = e.activity_nr AND v.load_dt < DATE '2019-10-01'
WHERE in_scope GROUP BY e.activity_nr
