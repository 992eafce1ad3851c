-- Companies whose whole feedback in one request (500 prompt tokens, small model) exceeds the input limit.
WITH reviews AS (
  SELECT company, review_id, "at", content,
         CAST(coalesce(len(regexp_extract_all(content, '[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), 0) AS BIGINT) AS tokens,
         row_number() OVER (PARTITION BY company ORDER BY "at", review_id) AS pos
  FROM (SELECT *, row_number() OVER (PARTITION BY company, review_id ORDER BY "at", content NULLS FIRST) AS rn FROM app_reviews)
  WHERE rn = 1
), m AS (SELECT max_tokens - max_output AS max_input FROM model_specs WHERE model = 'chat-small-16k')
SELECT company, 500 + 7 + sum(tokens) AS total, (SELECT max_input FROM m) AS max_input
FROM reviews GROUP BY company HAVING 500 + 7 + sum(tokens) > (SELECT max_input FROM m)
