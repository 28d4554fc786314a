WITH listed AS (SELECT *, unnest(string_split(event_keyword, ',')) AS item FROM current_accident)
SELECT upper(trim(item, ' ')) AS keyword, count(DISTINCT summary_nr) AS accidents,
       count(DISTINCT summary_nr) FILTER (fatality = 'X') AS fatal_accidents,
       fatal_accidents / accidents AS fatal_share, max(event_date) AS last_event_date
FROM listed WHERE keyword <> '' GROUP BY keyword
