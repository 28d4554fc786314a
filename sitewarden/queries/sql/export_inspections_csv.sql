SELECT * REPLACE (
    nullif(estab_name, '') AS estab_name, nullif(site_address, '') AS site_address,
    nullif(site_city, '') AS site_city, nullif(site_state, '') AS site_state,
    nullif(site_zip, '') AS site_zip, nullif(mail_address, '') AS mail_address,
    nullif(naics_code, '') AS naics_code, nullif(insp_type, '') AS insp_type)
FROM inspection
