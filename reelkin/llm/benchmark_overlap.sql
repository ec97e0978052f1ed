-- Every run of a document's words is compared with every window of the same width.
WITH docs AS (
  SELECT doc_id, regexp_extract_all({{lower_cased_text}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
),
items AS (
  SELECT item_id, regexp_extract_all({{lower_cased_text}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
         least(len(words), 10) AS width
  FROM benchmark
),
windows AS (
  SELECT item_id, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
  FROM items WHERE width > 0
),
runs AS (
  SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
         unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
  FROM docs, (SELECT DISTINCT width FROM items WHERE width > 0)
),
hits AS (
  SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
  FROM runs JOIN windows USING (run)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
