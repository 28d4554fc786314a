-- Every distinct version of an inspection with its postal code, address and key.
WITH coded AS (
    SELECT DISTINCT *, regexp_replace(site_zip, '\.0$', '') AS code FROM inspection
), padded AS (
    SELECT * EXCLUDE (code),
           CASE WHEN length(code) BETWEEN 1 AND 4 THEN lpad(code, 5, '0') ELSE code END AS postal
    FROM coded
), joined AS (
    SELECT *,
           nullif(concat_ws(',', nullif(site_address, ''), nullif(site_city, ''),
                            nullif(site_state, ''), nullif(postal, '')), '') AS address
    FROM padded
)
SELECT *,
       trim(regexp_replace(upper(address), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS address_key,
       coalesce(site_state = 'OR' AND open_date > DATE '2019-01-01', false) AS in_scope
FROM joined
