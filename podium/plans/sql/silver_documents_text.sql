-- Silver of the documents' text columns, ids left out.
SELECT DISTINCT coalesce(regexp_replace(text, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS text, coalesce(regexp_replace(lang, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS lang, coalesce(regexp_replace(source, '[^a-zA-Z0-9,.''" ]', '', 'g'), 'None') AS source, n_chars FROM documents
