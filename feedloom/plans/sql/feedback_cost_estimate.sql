-- Usable social feedback per seed company and the cost of summarising it with the large model.
WITH keys AS (
  SELECT site_id, url, seq,
         CASE WHEN host IS NOT NULL AND host NOT LIKE '%:%' AND host LIKE '%.%'
              THEN regexp_replace(host, '^www\.', '') END AS domain
  FROM (SELECT site_id, url, seq,
               CASE WHEN regexp_matches(lower(trim(url)), '^https?://')
                    THEN regexp_extract(lower(trim(url)), '^https?://([^/?#]*)', 1) END AS host
        FROM sites)
), companies AS (
  SELECT DISTINCT nullif(regexp_extract(domain, '^(.*)\.[^.]*$', 1), '') AS company FROM keys
  WHERE nullif(regexp_extract(domain, '^(.*)\.[^.]*$', 1), '') IS NOT NULL
), latest AS (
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
helpful AS (
  SELECT item_id FROM (
    SELECT item_id, output, row_number() OVER (PARTITION BY item_id ORDER BY call_id DESC) AS rn
    FROM llm_calls WHERE stage = 'helpfulness' AND status = 'ok' AND item_id IS NOT NULL)
  WHERE rn = 1 AND lower(trim(output)) = 'true'
),
per AS (
  SELECT l.company, count(*) AS n_raw,
    count(*) FILTER (WHERE h.item_id IS NOT NULL AND regexp_matches(l.body, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')) AS n_helpful,
    coalesce(sum(len(regexp_extract_all(l.body, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) FILTER (WHERE h.item_id IS NOT NULL AND regexp_matches(l.body, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), 0) AS n_words
  FROM latest l LEFT JOIN helpful h ON h.item_id = l.item_id GROUP BY l.company
),
est AS (
  SELECT c.company, coalesce(n_raw, 0) AS n_raw, coalesce(n_helpful, 0) AS n_helpful, CAST(coalesce(n_words, 0) AS BIGINT) AS n_words,
    CAST(ceil(coalesce(n_words, 0) * 4 / 3) AS BIGINT) AS est_tokens
  FROM companies c LEFT JOIN per p ON p.company = c.company
)
SELECT company, n_raw, n_helpful, n_words, est_tokens,
  CAST(est_tokens * (SELECT input_cost FROM model_specs WHERE model = 'chat-large-128k') * 0.001 AS DECIMAL(18, 8)) AS est_cost,
  CASE WHEN n_helpful < 3 THEN 'insufficient' ELSE 'ok' END AS status
FROM est
