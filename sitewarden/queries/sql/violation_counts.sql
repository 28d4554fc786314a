SELECT activity_nr, site_state, open_date, coalesce(violations, 0) AS violations,
       coalesce(citations, 0) AS citations, coalesce(penalty, 0)::DECIMAL(22, 2) AS penalty
FROM current_inspection LEFT JOIN violation_total USING (activity_nr)
