-- Components of documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT doc_id,
           unnest(list_distinct([array_to_string(words[place:place + 4], ' ')
                                 FOR place IN generate_series(1, greatest(len(words) - 4, 1))])) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlaps_found AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY a.doc_id, b.doc_id
), links AS (
    SELECT o.doc_id, o.other_id
    FROM overlaps_found o JOIN sizes a ON a.doc_id = o.doc_id JOIN sizes b ON b.doc_id = o.other_id
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
