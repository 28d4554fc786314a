-- The inspection numbers that followed a death.
SELECT DISTINCT rel_insp_nr AS activity_nr, true AS fatal FROM accident_injury
WHERE degree_of_inj = 1
