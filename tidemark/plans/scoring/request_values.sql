-- One row per key of a request body, with its text and its number.
-- uses: request_bodies
SELECT request_id, name, json_type(item) = 'VARCHAR' AS is_text, item ->> '$' AS text, CASE
    WHEN isfinite(try_cast(text AS DOUBLE))
        AND regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    THEN try_cast(text AS DOUBLE) END AS x
FROM (SELECT request_id, unnest(json_keys(body)) AS name, unnest(body -> '$.*') AS item FROM request_bodies)
