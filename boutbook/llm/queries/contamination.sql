WITH worded AS (
  SELECT row_number() OVER () AS line, doc_id, item_id::VARCHAR AS item_id, is_item,
         regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME
        SELECT item_id, text, true AS is_item FROM benchmark)
), runs AS (
  SELECT *, list(word) OVER (
           PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
  FROM (SELECT * EXCLUDE (words), unnest(words) AS word, unnest(range(len(words))) AS place
        FROM worded)
), windows AS (
  SELECT item_id, len(run) AS size, array_to_string(run, ' ') AS passage
  FROM runs
  WHERE is_item AND (len(run) = 13 OR place = 0)
), passages AS (
  SELECT doc_id, place, array_to_string(run[:size], ' ') AS passage
  FROM runs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(run)
  WHERE NOT is_item
), hits AS (
  SELECT doc_id, len(list_distinct(flatten(list(range(place, place + size))))) AS words_hit,
         list_sort(list_distinct(list(item_id))) AS items
  FROM passages JOIN windows USING (passage)
  GROUP BY doc_id
)
SELECT doc_id, coalesce(len(words), 0) AS n_words, coalesce(words_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
