-- The winning gazetteer row of each address key.
SELECT trim(regexp_replace(upper(address), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS address_key,
       address, lon, lat
FROM gazetteer
WHERE address IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY lon, lat, address) = 1
