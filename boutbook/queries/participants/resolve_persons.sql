WITH RECURSIVE seen AS (
    SELECT DISTINCT name, school, weight, year, wrestler_id, first, last,
        dense_rank() OVER (
            ORDER BY name, school NULLS FIRST, weight NULLS FIRST, year NULLS FIRST
        ) AS node
    FROM sides WHERE name IS NOT NULL
),
nodes AS (SELECT DISTINCT node, name, school, weight, year FROM seen),
links AS (
    SELECT a.node AS a, b.node AS b FROM seen a JOIN seen b USING (wrestler_id)
    WHERE a.first = b.first OR a.last = b.last
    UNION
    SELECT a.node, b.node FROM nodes a JOIN nodes b USING (name, school)
    WHERE abs(a.year::BIGINT - b.year) <= 1
),
reach AS (
    SELECT node, node AS other FROM nodes
    UNION
    SELECT node, b FROM reach JOIN links ON a = other
),
founders AS (SELECT node, min(other) AS founder FROM reach GROUP BY node)
SELECT n.name, n.school, n.weight, n.year, f.name AS person_name,
    min(n.year) OVER (PARTITION BY founder) AS first_year,
    count(*) OVER (PARTITION BY founder) AS participants,
    (['resolved person', f.name, f.school, f.weight, f.year::VARCHAR]).as_uuid() AS person_id
FROM nodes n JOIN founders USING (node) JOIN nodes f ON f.node = founder
