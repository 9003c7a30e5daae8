-- Every feature value of the batch rows, with its number if it is numeric and has one.
-- uses: batch_texts, customer_features
SELECT *, CASE
    WHEN kind = 'numeric' AND isfinite(try_cast(text AS DOUBLE))
        AND regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    THEN try_cast(text AS DOUBLE) END AS x
FROM batch_texts JOIN customer_features USING (feature)
