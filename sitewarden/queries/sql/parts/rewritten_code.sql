-- Each raw code with its catalog form, now and as older reports wrote it. The shapes are tried
-- one after another here, unlike in the library.
WITH unprefixed AS (
    SELECT DISTINCT standard,
           CASE WHEN starts_with(standard, 'OAR ')
                THEN trim(split_part(standard[5:], '(', 1), ' ') ELSE standard END AS code
    FROM violation
), shaped AS (
    SELECT *,
           CASE WHEN regexp_full_match(code[9:], ' [A-Z].* [A-Za-z]+ [A-Za-z] [0-9]+') THEN 3
                WHEN regexp_full_match(code[9:], ' [A-Z].* [A-Za-z]+ [A-Za-z]') THEN 2
                WHEN regexp_full_match(code[9:], ' [A-Z].* [A-Za-z]+') THEN 1
                WHEN regexp_full_match(code[9:], '( [A-Z].*)?') THEN 0 END AS levels,
           string_split(code[11:], ' ') AS tokens
    FROM unprefixed
), cut AS (
    SELECT *,
           array_to_string(tokens[:len(tokens) - levels], ' ') AS number,
           tokens[len(tokens) - levels + 1:] AS tail,
           '(' || lower(nullif(code[10:10], '')) || ')' AS letter
    FROM shaped
)
SELECT standard,
       CASE WHEN NOT regexp_matches(code, '^19[0-9]{6}( |$)') THEN code
            WHEN levels IS NULL THEN replace(code, ' ', '')
            ELSE concat(code[:4], '.', code[5:8]::INT, letter,
                        '(' || regexp_replace(trim(nullif(number, ''), ' '), '^0+([0-9])', '\1')
                            || ')',
                        '(' || lower(tail[1]) || ')', '(' || tail[2] || ')',
                        '(' || regexp_replace(tail[3], '^0+([0-9])', '\1') || ')')
       END AS standard_paragraph,
       CASE WHEN NOT regexp_matches(code, '^19[0-9]{6}( |$)') THEN code
            WHEN levels IS NULL THEN replace(code, ' ', '')
            ELSE concat(code[:4], '.', trim(code[5:8], '0'), letter,
                        '(' || trim(trim(nullif(number, ''), '0'), ' ') || ')',
                        '(' || lower(tail[1]) || ')', '(' || tail[2] || ')',
                        '(' || trim(tail[3], '0') || ')')
       END AS legacy_paragraph
FROM cut
