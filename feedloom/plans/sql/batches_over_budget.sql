-- Batches of 50 consecutive reviews per company over the base model's limit with a 100-token prompt per row.
WITH reviews AS (
  SELECT company, review_id, "at", content,
         CAST(coalesce(len(regexp_extract_all(content, '[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), 0) AS BIGINT) AS tokens,
         row_number() OVER (PARTITION BY company ORDER BY "at", review_id) AS pos
  FROM (SELECT *, row_number() OVER (PARTITION BY company, review_id ORDER BY "at", content NULLS FIRST) AS rn FROM app_reviews)
  WHERE rn = 1
), m AS (SELECT least(tokens_per_minute, max_tokens - max_output) AS lim FROM model_specs WHERE model = 'chat-base-8k')
SELECT company, CAST((pos - 1) // 50 AS INTEGER) AS batch, CAST(count(*) AS INTEGER) AS n_rows,
  sum(100 + tokens) AS total, (SELECT lim FROM m) AS "limit"
FROM reviews GROUP BY company, (pos - 1) // 50 HAVING sum(100 + tokens) > (SELECT lim FROM m)
