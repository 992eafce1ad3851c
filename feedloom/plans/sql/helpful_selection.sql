-- Items labelled relevant and helpful, with text, of companies having both posts and comments.
WITH latest AS (
  SELECT * FROM (
    SELECT *, make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS created_at,
      row_number() OVER (PARTITION BY company, item_id ORDER BY
        batch_id DESC NULLS LAST, fetched_at DESC NULLS LAST, search_term DESC NULLS LAST, score DESC NULLS LAST,
        kind DESC NULLS LAST, created_utc DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST,
        title DESC NULLS LAST, body DESC NULLS LAST) AS rn
    FROM social_raw
    WHERE kind IN ('submission', 'comment') AND created_utc IS NOT NULL AND isfinite(created_utc))
  WHERE rn = 1
),
labels AS (
  SELECT item_id, stage, status = 'ok' AND lower(trim(output)) = 'true' AS yes FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, stage ORDER BY call_id DESC) AS rn
    FROM llm_calls WHERE stage IN ('relevance', 'helpfulness') AND item_id IS NOT NULL) WHERE rn = 1),
q AS (SELECT company FROM latest GROUP BY company
      HAVING count(*) FILTER (WHERE kind = 'submission') > 0 AND count(*) FILTER (WHERE kind = 'comment') > 0),
t AS (
  SELECT company, item_id, kind,
    CASE WHEN kind = 'comment' THEN body
         WHEN nullif(title, '') IS NOT NULL AND nullif(body, '') IS NOT NULL THEN title || ': ' || body
         ELSE coalesce(nullif(title, ''), nullif(body, '')) END AS text
  FROM latest WHERE company IN (SELECT company FROM q))
SELECT company, item_id, kind, text FROM t
WHERE regexp_matches(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
  AND item_id IN (SELECT item_id FROM labels WHERE stage = 'relevance' AND yes)
  AND item_id IN (SELECT item_id FROM labels WHERE stage = 'helpfulness' AND yes)
