WITH counted AS (
    SELECT site_state, year(open_date)::INT AS open_year, section, count(*) AS violations
    FROM coded_violation JOIN current_inspection USING (activity_nr)
    WHERE section IS NOT NULL AND site_state IS NOT NULL AND open_date IS NOT NULL
    GROUP BY ALL
)
SELECT site_state, open_year,
       row_number() OVER (period ORDER BY violations DESC, section)::INT AS place,
       section, standard_title, violations, violations / sum(violations) OVER period AS share
FROM counted LEFT JOIN combine_catalogs ON standard_paragraph = section
WINDOW period AS (PARTITION BY site_state, open_year)
QUALIFY place <= 10
