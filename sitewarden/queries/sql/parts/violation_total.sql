-- The counted violations of each inspection number, known or not.
SELECT activity_nr, count(*) AS violations, count(DISTINCT citation_id) AS citations,
       coalesce(sum(current_penalty), 0) AS penalty
FROM violation WHERE citation_id IS NOT NULL GROUP BY activity_nr
