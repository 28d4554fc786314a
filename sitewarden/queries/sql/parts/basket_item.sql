-- Each inspection number once with each section that it cites.
SELECT DISTINCT activity_nr, section FROM coded_violation
WHERE activity_nr IS NOT NULL AND section IS NOT NULL
