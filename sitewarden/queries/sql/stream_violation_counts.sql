SELECT activity_nr, count(citation_id) AS violations,
       coalesce(sum(current_penalty) FILTER (citation_id IS NOT NULL), 0)::DECIMAL(22, 2)
           AS penalty,
       max(load_dt) AS last_load_dt
FROM violation WHERE activity_nr IS NOT NULL GROUP BY activity_nr
