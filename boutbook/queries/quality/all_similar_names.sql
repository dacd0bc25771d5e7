WITH grams AS (
    SELECT name, gram, count(*) OVER (PARTITION BY name) AS size
    FROM (
        SELECT DISTINCT name, unnest([name[i:i + 2] FOR i IN range(1, length(name) - 1)]) AS gram
        FROM (SELECT DISTINCT name FROM sides)
    )
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b USING (gram)
WHERE a.name < b.name
GROUP BY a.name, b.name, a.size, b.size HAVING similarity >= 0.8
