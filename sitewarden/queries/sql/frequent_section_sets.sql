WITH RECURSIVE threshold AS (
    SELECT greatest(5, count(DISTINCT activity_nr) / 1000) AS needed FROM basket_item
), grown AS (
    SELECT activity_nr, section AS newest, section AS sections, 1 AS set_size FROM basket_item
    UNION ALL
    SELECT g.activity_nr, i.section, g.sections || '|' || i.section, g.set_size + 1
    FROM grown g JOIN basket_item i ON i.activity_nr = g.activity_nr AND i.section > g.newest
    QUALIFY count(*) OVER (PARTITION BY g.sections, i.section) >= (SELECT needed FROM threshold)
)
SELECT sections, set_size, count(*) AS baskets FROM grown WHERE set_size > 1 GROUP BY ALL
