WITH bouts AS (
    SELECT *, [school] AS team FROM sides JOIN round_orders USING (round) WHERE match_id IS NOT NULL
)
SELECT sex, div, year, weight, name, a.school,
    count(DISTINCT a.round) FILTER (a.round = b.round AND a.match_id <> b.match_id)
        AS rounds_wrestled_twice,
    bool_or(
        a.side = 'l' AND a.round_order < b.round_order
        AND a.bracket_side = 'championship' AND b.bracket_side = 'championship'
    ) AS advanced_after_losing
FROM bouts a JOIN bouts b USING (sex, div, year, weight, name, team)
GROUP BY sex, div, year, weight, name, a.school
HAVING rounds_wrestled_twice > 0 OR advanced_after_losing
