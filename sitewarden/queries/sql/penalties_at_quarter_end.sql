WITH standing AS (
    SELECT *, lead(hist_date, 1, DATE '9999-12-31') OVER (
               PARTITION BY activity_nr, citation_id
               ORDER BY hist_date, load_dt, hist_event NULLS FIRST, hist_penalty) AS until
    FROM violation_event
    WHERE activity_nr IS NOT NULL AND citation_id IS NOT NULL AND hist_date IS NOT NULL
      AND hist_penalty IS NOT NULL
), calendar AS (
    SELECT (unnest(generate_series(date_trunc('quarter', min(hist_date)), max(hist_date),
                                   INTERVAL 3 MONTH)) + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end
    FROM standing
)
SELECT quarter_end, count(*) AS citations, sum(hist_penalty)::DECIMAL(22, 2) AS standing_penalty,
       count(*) FILTER (hist_penalty = 0) AS zero_citations
FROM calendar JOIN standing ON hist_date <= quarter_end AND quarter_end < until
GROUP BY quarter_end
