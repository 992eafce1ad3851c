-- Requests and tokens per model and clock minute, against the model's minute limits.
WITH u AS (
  SELECT model, date_trunc('minute', created_at) AS minute, count(*) AS requests,
    sum(CASE WHEN status = 'ok' THEN prompt_tokens + completion_tokens ELSE est_tokens END) AS tokens
  FROM llm_calls GROUP BY ALL)
SELECT u.model, u.minute, u.requests, u.tokens,
  u.requests > m.requests_per_minute AS over_requests, u.tokens > m.tokens_per_minute AS over_tokens
FROM u LEFT JOIN model_specs m ON m.model = u.model
