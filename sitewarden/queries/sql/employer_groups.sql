WITH RECURSIVE pair AS (
    SELECT 'name ' || employer_key AS a, 'mail ' || mail_key AS b, min(activity_nr) AS least_nr
    FROM named_inspection GROUP BY ALL
), link AS (
    SELECT a, b, least_nr FROM pair UNION SELECT b, a, least_nr FROM pair
), reach AS (
    SELECT a AS node, min(least_nr) AS least_nr FROM link GROUP BY a
    UNION
    SELECT link.b, reach.least_nr FROM reach JOIN link ON link.a = reach.node
), family AS (
    SELECT node, min(least_nr) AS least_nr FROM reach GROUP BY node
)
SELECT activity_nr, coalesce(least_nr, activity_nr) AS group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size
FROM named_inspection
LEFT JOIN family ON node = coalesce('name ' || employer_key, 'mail ' || mail_key)
