-- Upper-case names are firms; other listings take the nearest earlier firm of their guide.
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
  GROUP BY doc, page, block, line),
cand AS (
  SELECT *, bold_no_colon AND text = upper(text) AS cand FROM lines),
runs AS (
  SELECT *, seq - row_number() OVER (PARTITION BY doc, cand ORDER BY seq) AS grp FROM cand),
marked AS (
  SELECT *, cand AND row_number() OVER (PARTITION BY doc, cand, grp ORDER BY seq) % 2 = 1 AS is_header FROM runs),
records AS (
  SELECT * FROM (
    SELECT *, sum(CAST(is_header AS BIGINT)) OVER (PARTITION BY doc ORDER BY seq ROWS UNBOUNDED PRECEDING) AS record
    FROM marked)
  WHERE record > 0),
r AS (
  SELECT *, seq = min(seq) OVER (PARTITION BY doc, record) AS is_first,
    CASE WHEN label IS NOT NULL THEN regexp_replace(label, '\s*:$', '') END AS opened
  FROM records),
o AS (
  SELECT *,
    max(CASE WHEN opened IS NOT NULL AND NOT is_first THEN seq END)
      OVER (PARTITION BY doc, record ORDER BY seq ROWS UNBOUNDED PRECEDING) AS occ,
    last_value(CASE WHEN NOT is_first THEN opened END IGNORE NULLS)
      OVER (PARTITION BY doc, record ORDER BY seq ROWS UNBOUNDED PRECEDING) AS open_attr
  FROM r),
parts AS (
  SELECT doc, record, seq,
    CASE WHEN is_first THEN 'Name' ELSE coalesce(open_attr, 'Address/Phone') END AS attribute,
    CASE WHEN is_first THEN -1 ELSE coalesce(occ, 0) END AS occ,
    CASE WHEN is_first THEN trim(text) WHEN label IS NOT NULL THEN trim(coalesce(rest, '')) ELSE trim(text) END AS part
  FROM o),
occurrences AS (
  SELECT doc, record, attribute, occ,
    trim(coalesce(string_agg(part, ' ' ORDER BY seq) FILTER (WHERE part <> ''), '')) AS value
  FROM parts GROUP BY ALL),
attrs AS (
  SELECT doc, record, attribute, arg_max(value, occ) AS value FROM occurrences GROUP BY ALL),
n AS (SELECT doc, record, value AS name, value = upper(value) AS is_firm FROM attrs WHERE attribute = 'Name')
SELECT doc, record, name, is_firm,
  CASE WHEN NOT is_firm THEN last_value(CASE WHEN is_firm THEN name END IGNORE NULLS)
    OVER (PARTITION BY doc ORDER BY record ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS affiliation
FROM n
