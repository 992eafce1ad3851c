-- Requests, tokens and cost per company and stage.
WITH costs AS (
  SELECT c.*,
    CAST(CASE WHEN m.model IS NULL THEN NULL
              WHEN c.status = 'ok' THEN c.prompt_tokens * m.input_cost * 0.001 + c.completion_tokens * m.output_cost * 0.001
              WHEN c.status = 'rejected' THEN c.est_tokens * m.input_cost * 0.001 END AS DECIMAL(18, 8)) AS cost
  FROM llm_calls c LEFT JOIN model_specs m ON m.model = c.model
)
SELECT company, stage, count(*) AS requests, count(*) FILTER (WHERE status = 'ok') AS ok,
  sum(est_tokens) AS est_tokens,
  coalesce(sum(CASE WHEN status = 'ok' THEN prompt_tokens + completion_tokens END), 0) AS actual_tokens,
  CAST(coalesce(sum(cost), 0) AS DECIMAL(18, 8)) AS cost
FROM costs GROUP BY company, stage
