SELECT address_key, count(*) AS inspections, min(address) AS example_address,
       max(open_date) AS last_opened, coalesce(bool_or(site_address <> ''), false) AS has_street
FROM addressed_inspection ANTI JOIN known_point USING (address_key)
WHERE address_key IS NOT NULL GROUP BY address_key
