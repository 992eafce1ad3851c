-- Latest label call per (item_id, stage) with its answer parsed as a boolean.
SELECT item_id, stage, call_id,
  CASE WHEN status = 'ok' AND lower(trim(output)) = 'true' THEN true
       WHEN status = 'ok' AND lower(trim(output)) = 'false' THEN false END AS label,
  status
FROM (SELECT *, row_number() OVER (PARTITION BY item_id, stage ORDER BY call_id DESC) AS rn
      FROM llm_calls WHERE stage IN ('relevance', 'helpfulness') AND item_id IS NOT NULL)
WHERE rn = 1
