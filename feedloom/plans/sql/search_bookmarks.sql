-- Forward bookmark per (company, term): latest creation time, or the given now without history.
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
),
terms AS (SELECT DISTINCT company, term FROM (
  SELECT company, company AS term FROM companies UNION ALL SELECT company, replace(company, '-', ' ') FROM companies)),
seen AS (
  SELECT company, search_term AS term, max(created_utc) AS hi, min(created_utc) AS lo FROM social_raw
  WHERE created_utc IS NOT NULL AND NOT isnan(created_utc) GROUP BY ALL)
SELECT t.company, t.term,
  make_timestamp(CAST(round(hi * 1000000) AS BIGINT)) AS latest,
  make_timestamp(CAST(round(lo * 1000000) AS BIGINT)) AS oldest,
  coalesce(make_timestamp(CAST(round(hi * 1000000) AS BIGINT)), TIMESTAMP '2025-06-01 00:00:00') AS bookmark,
  hi IS NOT NULL AS has_history
FROM terms t LEFT JOIN seen s ON s.company = t.company AND s.term = t.term
