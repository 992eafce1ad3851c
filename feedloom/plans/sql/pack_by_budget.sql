-- Greedy in-order packing of each company's reviews under the base model's input budget (overhead 7, 100 rounds).
WITH RECURSIVE reviews AS (
  SELECT company, review_id, "at", content,
         CAST(coalesce(len(regexp_extract_all(content, '[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), 0) AS BIGINT) AS tokens,
         row_number() OVER (PARTITION BY company ORDER BY "at", review_id) AS pos
  FROM (SELECT *, row_number() OVER (PARTITION BY company, review_id ORDER BY "at", content NULLS FIRST) AS rn FROM app_reviews)
  WHERE rn = 1
),
b AS (SELECT max_tokens - max_output AS budget FROM model_specs WHERE model = 'chat-base-8k'),
fold(company, pos, review_id, tokens, cur_batch, cur_total, batch) AS (
  SELECT company, pos, review_id, tokens,
    0, CASE WHEN 7 + tokens >= (SELECT budget FROM b) THEN 0 ELSE tokens END,
    CASE WHEN 7 + tokens >= (SELECT budget FROM b) THEN NULL ELSE 0 END
  FROM reviews WHERE pos = 1
  UNION ALL
  SELECT r.company, r.pos, r.review_id, r.tokens,
    CASE WHEN 7 + r.tokens >= (SELECT budget FROM b) THEN f.cur_batch
         WHEN 7 + f.cur_total + r.tokens < (SELECT budget FROM b) THEN f.cur_batch ELSE f.cur_batch + 1 END,
    CASE WHEN 7 + r.tokens >= (SELECT budget FROM b) THEN f.cur_total
         WHEN 7 + f.cur_total + r.tokens < (SELECT budget FROM b) THEN f.cur_total + r.tokens ELSE r.tokens END,
    CASE WHEN 7 + r.tokens >= (SELECT budget FROM b) THEN NULL
         WHEN 7 + f.cur_total + r.tokens < (SELECT budget FROM b) THEN f.cur_batch ELSE f.cur_batch + 1 END
  FROM fold f JOIN reviews r ON r.company = f.company AND r.pos = f.pos + 1
)
SELECT company, review_id, CAST(tokens AS INTEGER) AS tokens,
  CAST(CASE WHEN batch IS NULL OR batch >= 100 THEN NULL ELSE batch END AS INTEGER) AS batch,
  CASE WHEN 7 + tokens >= (SELECT budget FROM b) THEN 'oversize' WHEN batch >= 100 THEN 'beyond_cap' ELSE 'ok' END AS status
FROM fold
