WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
  FROM documents
), runs AS (
  SELECT doc_id, place, count(*) OVER five AS size, string_agg(word, ' ') OVER five AS shingle
  FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
  WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), members AS (
  SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
  FROM (SELECT DISTINCT doc_id, shingle FROM runs WHERE size = 5 OR place = 0)
), links AS (
  SELECT a.doc_id AS a, b.doc_id AS b
  FROM members a JOIN members b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reachable(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM members) USING (doc_id)
