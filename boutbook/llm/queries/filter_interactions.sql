WITH split AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
         regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
  FROM documents
), failing AS (
  SELECT part, doc_id,
         concat(if(len(words) < 200, 'A', ''),
                if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
                if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
  FROM split
), kinds AS (
  SELECT part, failed, count(*) AS docs,
         count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS good,
         count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS toxic
  FROM failing GROUP BY ALL
), letters AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), filter_orders AS (
  SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct(string_split(filter_order, ''))) = 5
), walked AS (
  SELECT *, filter_order[step] AS letter,
         coalesce(list_filter([1, 2, 3, 4, 5], lambda n: contains(failed, filter_order[n]))[1], 6)
           AS removed_at
  FROM kinds, filter_orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
), counted AS (
  SELECT part, filter_order, step,
         sum(if(removed_at > step, docs, 0))::BIGINT AS kept,
         sum(if(removed_at = step, docs, 0))::BIGINT AS removed,
         sum(if(removed_at < step AND contains(failed, letter), docs, 0))::BIGINT AS redundant,
         sum(if(failed = letter, docs, 0))::BIGINT AS unique_fails,
         sum(if(removed_at = step, good, 0))::BIGINT AS good_lost,
         sum(if(removed_at = step, toxic, 0))::BIGINT AS toxic_lost
  FROM walked GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley,
       filter_order[step] AS "filter"
FROM counted
