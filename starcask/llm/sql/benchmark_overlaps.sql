WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents
          UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE doc_id IS NULL AND width > 0),
runs AS (
    SELECT doc_id, item_id, width, unnest([
        {'at_word': at_word, 'run': array_to_string(words[at_word:at_word + width - 1], ' ')}
        FOR at_word IN generate_series(1, len(words) - width + 1)], recursive := true)
    FROM worded JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 10)),
hit AS (
    SELECT d.doc_id, i.item_id::VARCHAR AS item,
           unnest(range(d.at_word, d.at_word + d.width)) AS word
    FROM runs d JOIN runs i USING (run) WHERE d.doc_id IS NOT NULL AND i.doc_id IS NULL)
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL)
LEFT JOIN hit USING (doc_id) GROUP BY doc_id
