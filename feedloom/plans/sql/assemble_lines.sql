-- Kept spans joined into numbered lines with their attribute label.
WITH body AS (
  SELECT doc, size AS body_size FROM (
    SELECT doc, size, row_number() OVER (PARTITION BY doc ORDER BY n DESC, size ASC) AS rn
    FROM (SELECT doc, size, count(*) AS n FROM doc_spans GROUP BY ALL))
  WHERE rn = 1),
blocks AS (
  SELECT doc, page, block, bool_and(block_type = 0 AND y0 >= 52 AND y1 <= 762) AS in_area
  FROM doc_spans GROUP BY ALL),
passing AS (
  SELECT s.*, b.in_area AND s.color <> 16777215
              AND s.size >= body.body_size - 0.005 AND s.size <= body.body_size + 0.005 AS pass
  FROM doc_spans s JOIN blocks b USING (doc, page, block) JOIN body USING (doc)),
kept AS (
  SELECT * FROM (
    SELECT *, min(CASE WHEN NOT pass THEN span END) OVER (PARTITION BY doc, page, block, line) AS first_fail
    FROM passing)
  WHERE pass AND (first_fail IS NULL OR span < first_fail)),
lines AS (
  SELECT doc, page, block, line,
    row_number() OVER (PARTITION BY doc ORDER BY page, block, line) AS seq,
    string_agg(text, ' ' ORDER BY span) AS text,
    string_agg(CASE WHEN span <> first_span THEN text END, ' ' ORDER BY span) AS rest,
    CASE WHEN arg_min(flags, span) = 20 AND trim(arg_min(text, span)) LIKE '%:'
         THEN trim(regexp_replace(arg_min(text, span), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) END AS label,
    bool_and(flags = 20) AND NOT bool_or(text LIKE '%:%') AS bold_no_colon
  FROM (SELECT *, min(span) OVER (PARTITION BY doc, page, block, line) AS first_span FROM kept)
  GROUP BY doc, page, block, line)
SELECT doc, seq, page, block, line, text, label FROM lines
