SELECT doc_id, nullif(lang, '') AS lang, nullif(source, '') AS source, n_chars, text
FROM documents
WHERE NOT contains(concat(lang, source), '\')
