-- Distinct review texts with emoji and symbol code points removed.
SELECT content, regexp_replace(content, '[\x{24C2}-\x{10FFFF}\x{200D}\x{231A}\x{23CF}\x{23E9}]', '', 'g') AS stripped
FROM (SELECT DISTINCT content FROM app_reviews WHERE content IS NOT NULL)
