-- DuckDB measures edit distance in bytes, so each pair's characters are first mapped to ASCII.
WITH unknown AS (
    SELECT activity_nr, address_key AS written
    FROM addressed_inspection ANTI JOIN known_point USING (address_key)
), candidate AS (
    SELECT *, array_to_string(list_distinct(string_split(written || address_key, '')), '') AS used,
           array_to_string(list_transform(range(1, 128), lambda n: chr(n::INT)), '') AS plain
    FROM unknown JOIN known_point
      ON nullif(regexp_extract(written, '^[0-9]+'), '') = regexp_extract(address_key, '^[0-9]+')
     AND nullif(regexp_extract(written, ',[^,]*$'), '') = regexp_extract(address_key, ',[^,]*$')
)
SELECT activity_nr, address_key AS matched_key,
       levenshtein(translate(written, used, plain), translate(address_key, used, plain))::INT
           AS edit_distance,
       lon, lat
FROM candidate WHERE edit_distance <= 2
QUALIFY row_number() OVER (PARTITION BY activity_nr ORDER BY edit_distance, address_key) = 1
