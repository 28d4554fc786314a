WITH sent AS (
    SELECT *, lag(i) OVER (PARTITION BY activity_nr ORDER BY load_dt) AS was
    FROM (SELECT DISTINCT * FROM inspection) i
), compared AS (
    SELECT *, CASE WHEN was IS NOT NULL THEN concat_ws(',',
               if(estab_name IS DISTINCT FROM was.estab_name, 'estab_name', NULL),
               if(site_address IS DISTINCT FROM was.site_address, 'site_address', NULL),
               if(site_city IS DISTINCT FROM was.site_city, 'site_city', NULL),
               if(site_state IS DISTINCT FROM was.site_state, 'site_state', NULL),
               if(site_zip IS DISTINCT FROM was.site_zip, 'site_zip', NULL),
               if(mail_address IS DISTINCT FROM was.mail_address, 'mail_address', NULL),
               if(naics_code IS DISTINCT FROM was.naics_code, 'naics_code', NULL),
               if(insp_type IS DISTINCT FROM was.insp_type, 'insp_type', NULL),
               if(nr_in_estab IS DISTINCT FROM was.nr_in_estab, 'nr_in_estab', NULL),
               if(open_date IS DISTINCT FROM was.open_date, 'open_date', NULL),
               if(close_conf_date IS DISTINCT FROM was.close_conf_date, 'close_conf_date', NULL)
           ) END AS changed_columns
    FROM sent
)
SELECT activity_nr, row_number() OVER versions::INT AS version_nr, load_dt AS valid_from,
       lead(load_dt) OVER versions AS valid_to, changed_columns,
       * EXCLUDE (activity_nr, load_dt, was, changed_columns)
FROM compared WHERE changed_columns IS DISTINCT FROM ''
WINDOW versions AS (PARTITION BY activity_nr ORDER BY load_dt)
