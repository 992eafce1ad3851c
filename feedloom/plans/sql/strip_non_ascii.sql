-- Span text without code points above U+007F.
SELECT span_id, regexp_replace(text, '[^\x00-\x7F]', '', 'g') AS ascii_text FROM doc_spans
