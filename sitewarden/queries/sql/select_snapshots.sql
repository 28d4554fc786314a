WITH expected AS (
    SELECT DISTINCT regexp_extract(file_path, '^(.*)/', 1) AS folder,
           unnest(['accident', 'accident_abstract', 'accident_injury', 'inspection', 'violation',
                   'violation_event', 'violation_gen_duty_std']) AS dataset
    FROM landed_archives
), days AS (
    SELECT *, unnest([DATE '2020-03-01', DATE '2020-02-29']) AS day FROM expected
)
SELECT folder, dataset, max(day) FILTER (file_path IS NOT NULL) AS snapshot_date,
       arg_max(file_path, day) AS file_path
FROM days LEFT JOIN landed_archives
  ON file_path = concat(nullif(folder, '') || '/', 'enf_', dataset, '_', strftime(day, '%Y%m%d'),
                        '.csv.zip')
GROUP BY folder, dataset
