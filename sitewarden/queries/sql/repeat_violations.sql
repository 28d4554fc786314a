WITH cited AS (
    SELECT activity_nr, section, address_key, open_date
    FROM basket_item JOIN addressed_inspection USING (activity_nr) WHERE site_address <> ''
)
SELECT c.activity_nr, c.section, c.address_key, c.open_date, count(*) AS prior_inspections,
       max(p.open_date) AS last_prior_date
FROM cited c JOIN cited p USING (address_key, section)
WHERE c.open_date - p.open_date BETWEEN 1 AND 1826
GROUP BY ALL
