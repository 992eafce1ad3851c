-- Rows created before the greatest creation time of earlier batches of the same company and term.
WITH r AS (SELECT DISTINCT company, search_term, item_id, batch_id, created_utc FROM social_raw),
b AS (
  SELECT r.company, r.search_term, r.item_id, r.batch_id, r.created_utc, max(e.created_utc) AS bookmark
  FROM r JOIN social_raw e
    ON e.company = r.company AND e.search_term = r.search_term AND e.batch_id < r.batch_id
  GROUP BY ALL)
SELECT company, search_term, item_id, batch_id, max(bookmark - created_utc) AS lag_seconds
FROM b WHERE created_utc < bookmark GROUP BY ALL
