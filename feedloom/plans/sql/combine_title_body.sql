-- 'title: body' of submissions in three modes.
SELECT item_id, title, body,
  CASE WHEN nullif(title, '') IS NOT NULL AND nullif(body, '') IS NOT NULL THEN title || ': ' || body
       ELSE coalesce(nullif(title, ''), nullif(body, '')) END AS skip_empty,
  title || ': ' || coalesce(body, '') AS body_as_empty,
  title || ': ' || body AS strict
FROM (SELECT DISTINCT item_id, title, body FROM social_raw WHERE kind = 'submission')
