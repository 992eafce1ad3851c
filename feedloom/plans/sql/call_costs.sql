-- Cost of each call from its tokens and the model's prices per 1,000 tokens.
SELECT c.call_id, c.model,
  CAST(CASE WHEN m.model IS NULL THEN NULL
            WHEN c.status = 'ok' THEN c.prompt_tokens * m.input_cost * 0.001 + c.completion_tokens * m.output_cost * 0.001
            WHEN c.status = 'rejected' THEN c.est_tokens * m.input_cost * 0.001 END AS DECIMAL(18, 8)) AS cost
FROM llm_calls c LEFT JOIN model_specs m ON m.model = c.model
