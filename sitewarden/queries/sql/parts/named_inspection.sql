-- The latest version of each inspection with the keys of its employer's name and office.
SELECT *,
       nullif(regexp_replace(upper(estab_name), '[^\p{L}\p{Nd}]', '', 'g'), '') AS employer_key,
       nullif(regexp_replace(upper(mail_address), '[^\p{L}\p{Nd}]', '', 'g'), '') AS mail_key
FROM addressed_inspection
