-- Per stage and two models: agreement on the items both labelled, and the cost of those labels.
WITH latest AS (
    SELECT * FROM llm_calls
    WHERE stage IN ('relevance', 'helpfulness') AND item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id, stage, model ORDER BY call_id DESC) = 1
), labels AS (
    SELECT item_id, stage, c.model, lower(trim(output)) = 'true' AS label,
        coalesce(CAST(c.prompt_tokens * s.input_cost * 0.001 + c.completion_tokens * s.output_cost * 0.001 AS DECIMAL(18, 8)), 0) AS cost
    FROM latest c LEFT JOIN model_specs s ON s.model = c.model
    WHERE status = 'ok' AND lower(trim(output)) IN ('true', 'false')
), pairs AS (
    SELECT a.stage, a.model AS model_a, b.model AS model_b, count(*) AS n_items,
        avg(CAST(a.label = b.label AS INT)) AS agreement, avg(CAST(a.label AS INT)) AS pa, avg(CAST(b.label AS INT)) AS pb,
        CAST(sum(a.cost) AS DECIMAL(18, 8)) AS cost_a, CAST(sum(b.cost) AS DECIMAL(18, 8)) AS cost_b
    FROM labels a JOIN labels b ON a.item_id = b.item_id AND a.stage = b.stage AND a.model < b.model
    GROUP BY ALL
)
SELECT stage, model_a, model_b, n_items, agreement,
    CASE WHEN pa * pb + (1 - pa) * (1 - pb) < 1
        THEN (agreement - pa * pb - (1 - pa) * (1 - pb)) / (1 - pa * pb - (1 - pa) * (1 - pb)) END AS kappa,
    cost_a, cost_b
FROM pairs
