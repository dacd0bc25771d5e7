WITH RECURSIVE successors AS (
    SELECT match_id, min(next_match_id) AS successor
    FROM staged_results WHERE is_winner GROUP BY match_id
    HAVING count(DISTINCT next_match_id) = 1
        AND successor IN (SELECT match_id FROM staged_matches)
),
ending AS (
    SELECT match_id, match_id AS end_match_id, round AS end_round, 0 AS hops
    FROM staged_matches ANTI JOIN successors USING (match_id)
    UNION ALL
    SELECT s.match_id, end_match_id, end_round, hops + 1
    FROM ending e JOIN successors s ON s.successor = e.match_id
)
SELECT match_id, end_match_id, end_round, hops, hops IS NULL AS loops
FROM staged_matches LEFT JOIN ending USING (match_id)
