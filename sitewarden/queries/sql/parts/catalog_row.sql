-- All rows of both catalogs.
SELECT *, 'federal' AS source FROM standards
UNION ALL BY NAME
SELECT *, 'state' AS source FROM state_standards
