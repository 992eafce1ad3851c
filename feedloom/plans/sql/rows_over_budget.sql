-- Review texts whose prompt (6100 tokens) plus text exceed the hosted model's request limit.
WITH m AS (SELECT least(tokens_per_minute, max_tokens - max_output) AS lim FROM model_specs WHERE model = 'hosted-chat-b'),
r AS (SELECT DISTINCT review_id, content FROM app_reviews)
SELECT review_id, CAST(6100 + coalesce(len(regexp_extract_all(content, '[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), 0) AS INTEGER) AS total, (SELECT lim FROM m) AS "limit"
FROM r WHERE 6100 + coalesce(len(regexp_extract_all(content, '[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), 0) > (SELECT lim FROM m)
