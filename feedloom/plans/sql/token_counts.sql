-- Declared token estimate: word runs plus other single non-space characters.
SELECT source, id, text, CAST(len(regexp_extract_all(text, '[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')) AS INTEGER) AS tokens
FROM (SELECT DISTINCT 'app' AS source, review_id AS id, content AS text FROM app_reviews WHERE content IS NOT NULL
      UNION
      SELECT DISTINCT 'social', item_id, body FROM social_raw WHERE body IS NOT NULL)
