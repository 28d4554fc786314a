WITH issued AS (
    SELECT *, load_dt::DATE - issuance_date > 30 AS late FROM violation
    WHERE issuance_date IS NOT NULL
)
SELECT date_trunc('week', issuance_date)::DATE AS week_start, viol_type,
       count(*) FILTER (NOT late) AS violations,
       coalesce(sum(initial_penalty) FILTER (NOT late), 0)::DECIMAL(22, 2) AS penalty,
       count(*) FILTER (late) AS late_violations
FROM issued GROUP BY ALL
