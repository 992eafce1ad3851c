-- Seed URLs (trimmed, lower-cased) listed more than once.
SELECT lower(trim(url)) AS url, count(*) AS n, min(seq) AS first_seq
FROM sites GROUP BY 1 HAVING count(*) > 1
