-- Definitions that the queries' SQL shares. The helpers in catalog.py are written out before use.
WITH RECURSIVE
normalized AS (
    SELECT match_id, sex.cleaned() AS sex, div.cleaned() AS div, year,
        w_wrestler_id.unless_nan() AS w_wrestler_id,
        l_wrestler_id.unless_nan() AS l_wrestler_id,
        w_first.cleaned() AS w_first, w_last.cleaned() AS w_last, w_school.cleaned() AS w_school,
        l_first.cleaned() AS l_first, l_last.cleaned() AS l_last, l_school.cleaned() AS l_school,
        wt.cleaned() AS wt, round.cleaned() AS round, type.cleaned() AS type,
        w_score.unless_nan() AS w_score, l_score.unless_nan() AS l_score,
        min.unless_nan() AS min, sec.unless_nan() AS sec, ot.cleaned() AS ot,
        w_seed.unless_nan() AS w_seed, l_seed.unless_nan() AS l_seed,
        type_notes.cleaned() AS type_notes, notes.cleaned() AS notes,
        mat, source_ref.cleaned() AS source_ref
    FROM raw_matches
),
cleaned AS (SELECT * EXCLUDE (wt, mat, source_ref), wt AS weight FROM normalized),
named AS (
    SELECT *, w_first || '|' || w_last AS w_name, l_first || '|' || l_last AS l_name FROM cleaned
),
graded_corrections AS (
    SELECT *, CASE
        WHEN column_name NOT SIMILAR TO '[wl]_(first|last|school|seed|wrestler_id)'
            THEN 'bad_column'
        WHEN column_name SIMILAR TO '[wl]_(seed|wrestler_id)'
            AND value NOT SIMILAR TO '-?[0-9]+(\.[0-9]+)?' THEN 'bad_value'
    END AS fault
    FROM corrections
),
last_corrections AS (
    SELECT * FROM graded_corrections WHERE fault IS NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY match_id, column_name)
),
patches AS (
    SELECT match_id, map(list(column_name), list([value])) AS fix
    FROM last_corrections GROUP BY match_id
),
patched AS (
    SELECT cleaned.* REPLACE (
        coalesce(fix['w_first'], [w_first])[1] AS w_first,
        coalesce(fix['w_last'], [w_last])[1] AS w_last,
        coalesce(fix['w_school'], [w_school])[1] AS w_school,
        coalesce(fix['w_seed']::DOUBLE[], [w_seed])[1] AS w_seed,
        coalesce(fix['w_wrestler_id']::DOUBLE[], [w_wrestler_id])[1] AS w_wrestler_id,
        coalesce(fix['l_first'], [l_first])[1] AS l_first,
        coalesce(fix['l_last'], [l_last])[1] AS l_last,
        coalesce(fix['l_school'], [l_school])[1] AS l_school,
        coalesce(fix['l_seed']::DOUBLE[], [l_seed])[1] AS l_seed,
        coalesce(fix['l_wrestler_id']::DOUBLE[], [l_wrestler_id])[1] AS l_wrestler_id
    )
    FROM cleaned LEFT JOIN patches ON cleaned.match_id = patches.match_id
),
corrected AS (
    SELECT *, w_first.stripped() || '|' || w_last.stripped() AS w_name,
        l_first.stripped() || '|' || l_last.stripped() AS l_name
    FROM patched
),
sides AS (
    SELECT match_id, sex, div, year, weight, round, 'w' AS side, w_name AS name, w_first AS first,
        w_last AS last, w_school AS school, w_seed AS seed, w_wrestler_id AS wrestler_id
    FROM named
    UNION ALL
    SELECT match_id, sex, div, year, weight, round, 'l', l_name, l_first, l_last, l_school, l_seed,
        l_wrestler_id
    FROM named
),
corrected_sides AS (
    SELECT w_name AS name, w_school AS school, weight, year, w_seed AS seed,
        w_wrestler_id AS wrestler_id
    FROM corrected
    UNION ALL
    SELECT l_name, l_school, weight, year, l_seed, l_wrestler_id FROM corrected
),
variants AS (
    SELECT *, (['variant', name, school, weight, year::VARCHAR, seed.as_jvm_text(),
        wrestler_id.as_jvm_text()]).as_uuid() AS participant_id
    FROM (SELECT DISTINCT name, school, weight, year, seed, wrestler_id FROM sides)
),
corrected_variants AS (
    SELECT *, (['variant', name, school, weight, year::VARCHAR, seed.as_jvm_text(),
        wrestler_id.as_jvm_text()]).as_uuid() AS participant_id
    FROM (SELECT DISTINCT * FROM corrected_sides)
),
linked AS (
    SELECT m.*, w.participant_id AS w_participant_id, l.participant_id AS l_participant_id
    FROM corrected m
    JOIN corrected_variants w ON (m.w_name, m.w_school, m.weight, m.year)
        IS NOT DISTINCT FROM (w.name, w.school, w.weight, w.year)
    JOIN corrected_variants l ON (m.l_name, m.l_school, m.weight, m.year)
        IS NOT DISTINCT FROM (l.name, l.school, l.weight, l.year)
),
entries AS (
    SELECT name, school, weight, year, count(*) AS appearances, min(seed.as_int()) AS whole_seed,
        min(wrestler_id) AS lowest_id,
        first([first, last] ORDER BY first NULLS FIRST, last NULLS FIRST) AS name_parts,
        if(lowest_id IS NULL, name, NULL) AS key_name,
        if(lowest_id IS NULL, school, NULL) AS key_school
    FROM sides GROUP BY name, school, weight, year
),
persons AS (
    SELECT lowest_id AS wrestler_id, key_name, key_school, count(*) AS participants,
        first(name_parts[1] ORDER BY name IS NULL, -appearances, name_parts[1] NULLS FIRST,
            name_parts[2] NULLS FIRST) AS first_name,
        first(name_parts[2] ORDER BY name IS NULL, -appearances, name_parts[1] NULLS FIRST,
            name_parts[2] NULLS FIRST) AS last_name,
        'wrestler' AS role_type,
        (['person', lowest_id.as_jvm_text(), key_name, key_school]).as_uuid() AS person_id,
        (['role', lowest_id.as_jvm_text(), key_name, key_school]).as_uuid() AS role_id
    FROM entries GROUP BY lowest_id, key_name, key_school
),
sound_matches AS (
    SELECT * FROM (SELECT DISTINCT * FROM named WHERE match_id IS NOT NULL)
    LEFT JOIN (SELECT round, round_order FROM round_orders) USING (round)
    QUALIFY count(*) OVER (PARTITION BY match_id) = 1
),
sound_sides AS (
    SELECT *, true AS is_winner, w_name AS name, w_school AS school, w_score AS score
    FROM sound_matches
    UNION ALL
    SELECT *, false, l_name, l_school, l_score
    FROM sound_matches WHERE (w_name, w_school) IS DISTINCT FROM (l_name, l_school)
),
corrected_matches AS (
    SELECT *, (w_name, w_school) IS DISTINCT FROM (l_name, l_school) AS two_sided
    FROM (SELECT DISTINCT * FROM corrected WHERE match_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY match_id) = 1
),
corrected_entries AS (
    SELECT name, school, min(wrestler_id) AS wrestler_id
    FROM corrected_sides GROUP BY name, school, weight, year
),
model_sizes AS (
    SELECT unnest(['person', 'role']) AS table_name,
        count(DISTINCT wrestler_id) + count(DISTINCT (name, school)) FILTER (wrestler_id IS NULL)
            AS row_count
    FROM corrected_entries
    UNION ALL SELECT 'school', count(DISTINCT school) FROM corrected_entries
    UNION ALL SELECT 'tournament', count(DISTINCT (sex, div, year)) FROM corrected
    UNION ALL SELECT 'participant', count(*) FROM corrected_entries
    UNION ALL SELECT 'match', count(*) FROM corrected_matches
    UNION ALL
    SELECT 'participant_match', count(*) + count(*) FILTER (two_sided) FROM corrected_matches
),
school_grams AS (
    SELECT school, n, gram, count(*) OVER (PARTITION BY school) AS size
    FROM (
        SELECT DISTINCT school, n,
            unnest([school[i:i + 2] FOR i IN range(1, length(school) - 1)]) AS gram
        FROM (SELECT school, count(*) AS n FROM sides GROUP BY school)
    )
),
spelling_map AS (
    SELECT a.school AS spelling, a.n AS appearances, b.school AS canonical,
        b.n AS canonical_appearances, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM school_grams a JOIN school_grams b USING (gram)
    WHERE b.n >= 10 * a.n
    GROUP BY a.school, a.n, a.size, b.school, b.n, b.size HAVING similarity >= 0.5
    QUALIFY rank() OVER (PARTITION BY a.school ORDER BY similarity DESC, b.n DESC, b.school) = 1
),
updates AS (
    SELECT DISTINCT * REPLACE (
        w_wrestler_id.unless_nan() AS w_wrestler_id,
        l_wrestler_id.unless_nan() AS l_wrestler_id,
        w_score.unless_nan() AS w_score, l_score.unless_nan() AS l_score,
        min.unless_nan() AS min, sec.unless_nan() AS sec,
        w_seed.unless_nan() AS w_seed, l_seed.unless_nan() AS l_seed
    )
    FROM match_updates
),
deciding_updates AS (
    SELECT * FROM updates
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY entered_at DESC, update_id DESC) = 1
),
update_sides AS (
    SELECT received_at, w_first.cleaned() || '|' || w_last.cleaned() AS name,
        w_school.cleaned() AS school, wt.cleaned() AS weight, year, w_seed AS seed,
        w_wrestler_id AS wrestler_id
    FROM updates WHERE NOT deleted
    UNION ALL
    SELECT received_at, l_first.cleaned() || '|' || l_last.cleaned(), l_school.cleaned(),
        wt.cleaned(), year, l_seed, l_wrestler_id
    FROM updates WHERE NOT deleted
),
staged_persons AS (SELECT DISTINCT * FROM app_person),
staged_roles AS (SELECT DISTINCT * FROM app_role),
staged_schools AS (SELECT DISTINCT * FROM app_school),
staged_tournaments AS (SELECT DISTINCT * FROM app_tournament),
staged_participants AS (SELECT DISTINCT * FROM app_participant),
staged_matches AS (SELECT DISTINCT * FROM app_match),
staged_results AS (
    SELECT DISTINCT *, CASE WHEN is_winner THEN 'WON ' ELSE 'LOST ' END || score
        || coalesce(' (' || result_type || ')', '') AS result_text
    FROM app_participant_match
),
slots AS (
    SELECT match_id, result_text, json_object(
        'id', participant_id, 'name', first_name || ' ' || last_name, 'isWinner', is_winner,
        'resultText', result_text, 'status', 'PLAYED'
    )::VARCHAR AS slot
    FROM staged_results
    JOIN staged_participants USING (participant_id)
    LEFT JOIN staged_roles USING (role_id)
    LEFT JOIN staged_persons USING (person_id)
),
slot_lists AS (
    SELECT match_id, count(*) AS slot_count,
        '[' || string_agg(slot, ',' ORDER BY slot) || ']' AS participants
    FROM slots GROUP BY match_id
),
match_documents AS (
    SELECT m.*, won.next_match_id, coalesce(slot_count, 0)::INT AS participant_count, json_object(
        'id', m.match_id, 'name', round, 'nextMatchId', won.next_match_id, 'startTime', NULL,
        'state', 'DONE', 'participants', participants::JSON
    )::VARCHAR AS document
    FROM staged_matches m
    LEFT JOIN slot_lists s ON s.match_id = m.match_id
    LEFT JOIN staged_results won ON won.match_id = m.match_id AND won.is_winner
)
