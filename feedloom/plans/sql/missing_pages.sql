-- Landed pages that are not-found pages.
SELECT 'web' AS source, page_id AS id, (html LIKE '%Page not found%' OR html LIKE '%404 Not Found%') AS missing FROM web_pages
UNION ALL
SELECT 'review', page_key, (html LIKE '%Page not found%' OR html LIKE '%404 Not Found%') FROM review_pages
