WITH citation AS (
    SELECT activity_nr, citation_id, min(issuance_date) AS issued, max(abate_date) AS due,
           max(initial_penalty) AS amount
    FROM violation WHERE citation_id IS NOT NULL GROUP BY ALL
), entry AS (
    SELECT DISTINCT rel_insp_nr AS activity_nr, 1 AS kind, event_date AS entry_date, summary_nr
    FROM accident_injury JOIN current_accident USING (summary_nr)
    UNION ALL BY NAME
    SELECT activity_nr, 2 AS kind, open_date AS entry_date FROM current_inspection
    UNION ALL BY NAME
    SELECT activity_nr, 3 AS kind, close_conf_date AS entry_date FROM current_inspection
    UNION ALL BY NAME
    SELECT activity_nr, 4 AS kind, issued AS entry_date, citation_id, amount FROM citation
    UNION ALL BY NAME
    SELECT DISTINCT activity_nr, 5 AS kind, hist_date AS entry_date, citation_id, load_dt,
           hist_event, hist_penalty AS amount
    FROM violation_event WHERE citation_id IS NOT NULL
    UNION ALL BY NAME
    SELECT activity_nr, 6 AS kind, due AS entry_date, citation_id FROM citation
), numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY activity_nr
               ORDER BY entry_date, kind, summary_nr, citation_id, load_dt,
                        hist_event NULLS FIRST, amount NULLS FIRST) AS step
    FROM entry
    WHERE entry_date IS NOT NULL AND activity_nr IN (SELECT activity_nr FROM inspection)
), standing AS (
    -- Each amount stands until the next one of its citation.
    SELECT activity_nr, amount, step AS since,
           lead(step) OVER (PARTITION BY activity_nr, citation_id ORDER BY step) AS replaced
    FROM numbered WHERE amount IS NOT NULL
)
SELECT n.activity_nr, step, entry_date,
       ['accident', 'opened', 'closed', 'cited', 'history', 'due'][kind] AS entry_kind,
       summary_nr, citation_id, hist_event, n.amount,
       coalesce(sum(s.amount), 0)::DECIMAL(22, 2) AS standing_penalty
FROM numbered n
LEFT JOIN standing s
       ON s.activity_nr = n.activity_nr AND since <= step AND coalesce(step < replaced, true)
GROUP BY ALL
