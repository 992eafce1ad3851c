-- Search terms per company key: the key and the key with hyphens as spaces.
WITH keys AS (
  SELECT site_id, url, seq, display_name,
         CASE WHEN host IS NOT NULL AND host NOT LIKE '%:%' AND host LIKE '%.%'
              THEN regexp_replace(host, '^www\.', '') END AS domain
  FROM (SELECT site_id, url, seq, display_name,
               CASE WHEN regexp_matches(lower(trim(url)), '^https?://')
                    THEN regexp_extract(lower(trim(url)), '^https?://([^/?#]*)', 1) END AS host
        FROM sites)
), companies AS (
  SELECT site_id, url, seq, display_name, domain,
         nullif(regexp_extract(domain, '^(.*)\.[^.]*$', 1), '') AS company
  FROM keys
)
SELECT DISTINCT company, term FROM (
  SELECT company, company AS term FROM companies WHERE company IS NOT NULL
  UNION ALL
  SELECT company, replace(company, '-', ' ') FROM companies WHERE company IS NOT NULL)
