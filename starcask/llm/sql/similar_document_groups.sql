WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingled AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[at_word:at_word + 3], ' ')
        FOR at_word IN generate_series(1, greatest(len(words) - 3, 1))]) AS shingle
    FROM worded WHERE len(words) > 0),
sized AS (SELECT doc_id, count(*) AS n_shingles FROM shingled GROUP BY ALL),
overlapping AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingled a JOIN shingled b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL),
linked AS (
    SELECT one, other
    FROM overlapping JOIN sized a ON a.doc_id = one JOIN sized b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN linked ON one = member)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id,
       (SELECT count(*) FROM linked WHERE one = doc_id) AS n_links
FROM (SELECT doc_id, min(member) AS component_id FROM reached GROUP BY ALL)
LEFT JOIN sized USING (doc_id)
