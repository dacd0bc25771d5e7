WITH seen AS (
    SELECT match_id, 'w' AS side, w_name AS name, w_first AS first, w_last AS last, w_seed AS seed,
        w_wrestler_id AS id, (sex, div, year, weight, w_name, w_school) AS entry,
        (sex, div, year, weight, w_school) AS squad, round
    FROM corrected
    UNION ALL
    SELECT match_id, 'l', l_name, l_first, l_last, l_seed, l_wrestler_id,
        (sex, div, year, weight, l_name, l_school), (sex, div, year, weight, l_school), round
    FROM corrected
),
usual_names AS (
    SELECT id, first, last FROM seen WHERE name IS NOT NULL GROUP BY id, first, last
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY id)
),
numbers AS (
    SELECT match_id, side, entry, unnest(['seed', 'wrestler_id']) AS part, unnest([seed, id]) AS n
    FROM seen WHERE name IS NOT NULL
),
usual_numbers AS (
    SELECT entry, part, n FROM numbers GROUP BY entry, part, n
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY entry, part)
),
usual_bouts AS (SELECT id, squad, round FROM seen SEMI JOIN usual_names USING (id, first, last)),
renumbered AS (
    SELECT match_id, side, s.part, u.n::VARCHAR AS value
    FROM numbers s JOIN usual_numbers u ON s.entry IS NOT DISTINCT FROM u.entry AND s.part = u.part
    WHERE u.n IS NOT NULL AND s.n IS DISTINCT FROM u.n
),
suggested AS (
    SELECT match_id, side, if(s.last = u.last, 'first', 'last') AS part,
        if(s.last = u.last, u.first, u.last) AS value
    FROM seen s JOIN usual_names u USING (id)
    SEMI JOIN usual_bouts b ON s.id = b.id AND s.squad IS NOT DISTINCT FROM b.squad
    ANTI JOIN usual_bouts r ON s.id = r.id AND s.squad IS NOT DISTINCT FROM r.squad
        AND s.round IS NOT DISTINCT FROM r.round
    ANTI JOIN (FROM renumbered WHERE part = 'wrestler_id') USING (match_id, side)
    WHERE (s.first = u.first) <> (s.last = u.last)
    UNION
    FROM renumbered
)
SELECT (SELECT coalesce(max(seq), 0) FROM corrections)
        + 10 * (row_number() OVER (PARTITION BY column_name ORDER BY match_id) - 1)
        + list_position([
            'w_first', 'w_last', 'w_school', 'l_first', 'l_last', 'l_school',
            'w_seed', 'w_wrestler_id', 'l_seed', 'l_wrestler_id'
        ], column_name) AS seq,
    'usual_' || part AS rule_name, match_id, column_name, value
FROM (SELECT *, side || '_' || part AS column_name FROM suggested)
SEMI JOIN corrected_matches USING (match_id)
ANTI JOIN last_corrections USING (match_id, column_name)
