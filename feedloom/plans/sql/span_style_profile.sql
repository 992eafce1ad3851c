-- Span counts and vertical range by font size, flags and colour per guide.
SELECT doc, size, flags, color, count(*) AS n, min(y0) AS min_y0, max(y1) AS max_y1,
  count(*) FILTER (WHERE trim(text) LIKE '%:') AS n_colon
FROM doc_spans GROUP BY ALL
