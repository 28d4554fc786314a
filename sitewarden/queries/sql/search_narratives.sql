WITH document AS (
    SELECT activity_nr, citation_id,
           list_transform(regexp_extract_all(line_text, '[\p{L}\p{Nd}]+'), lambda w: lower(w))
               AS words
    FROM reassemble_narratives WHERE line_text IS NOT NULL
), term AS (
    SELECT *, count(*) OVER () AS documents, avg(len(words)) OVER () AS mean_length,
           unnest(['guardrail', 'harness', 'skylight']) AS term
    FROM document
), hit AS (
    SELECT *, len(list_filter(words, lambda w: w = term)) AS f,
           count(*) OVER (PARTITION BY term) AS n
    FROM term WHERE list_contains(words, term)
), scored AS (
    SELECT activity_nr, citation_id,
           sum(ln(1 + (documents - n + 0.5::DOUBLE) / (n + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * len(words) / mean_length))) AS score
    FROM hit GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, activity_nr, citation_id)::INT AS place, *
FROM scored QUALIFY place <= 50
