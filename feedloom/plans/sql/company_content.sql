-- All review and latest social text of every company.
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
)
SELECT company, 'reviews' AS "table", content FROM app_reviews
UNION ALL
SELECT company, 'social', body FROM latest
