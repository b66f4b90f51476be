-- Every line with its tokens, and with each token read as an integer and as a number.
-- uses: log_sections
SELECT *, regexp_split_to_array(line, '[\t-\r\x85\pZ]+') AS tokens,
    [CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS BIGINT) END FOR t IN tokens] AS longs,
    [try_cast(n AS INTEGER) FOR n IN longs] AS ints,
    [CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END FOR t IN tokens] AS numbers
FROM log_sections
