WITH step AS (
    SELECT *, row_number() OVER (
               PARTITION BY activity_nr, citation_id
               ORDER BY hist_date, load_dt, hist_event NULLS FIRST, hist_penalty NULLS FIRST) AS nr
    FROM (SELECT DISTINCT * FROM violation_event)
    WHERE activity_nr IS NOT NULL AND citation_id IS NOT NULL AND hist_date IS NOT NULL
)
SELECT activity_nr, citation_id, count(*) AS event_count,
       last(hist_event ORDER BY nr) AS last_event, max(hist_date) AS last_date,
       (max(hist_date) - min(hist_date))::INT AS days_open,
       arg_min(hist_penalty, nr) AS first_penalty, arg_max(hist_penalty, nr) AS last_penalty,
       (first_penalty - last_penalty)::DECIMAL(13, 2) AS reduction
FROM step GROUP BY activity_nr, citation_id
