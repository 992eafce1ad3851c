"""Column expressions: text, markup, URLs, phones, JSON-ish cells and UTC times."""
