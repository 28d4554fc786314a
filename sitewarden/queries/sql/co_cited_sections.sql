WITH item AS (SELECT *, count(*) OVER (PARTITION BY section) AS support FROM basket_item)
SELECT a.section AS section_a, b.section AS section_b, count(*) AS together,
       a.support AS with_a, b.support AS with_b,
       count(*) * (SELECT count(DISTINCT activity_nr) FROM item) / (a.support * b.support) AS lift
FROM item a JOIN item b ON a.activity_nr = b.activity_nr AND a.section < b.section
GROUP BY a.section, b.section, a.support, b.support
