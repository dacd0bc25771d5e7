WITH roles AS (
    SELECT * FROM staged_roles
    WHERE person_id IS NULL OR person_id IN (SELECT person_id FROM staged_persons)
),
participants AS (
    SELECT * FROM staged_participants
    WHERE (role_id IS NULL OR role_id IN (SELECT role_id FROM roles))
        AND (school_id IS NULL OR school_id IN (SELECT school_id FROM staged_schools))
),
matches AS (
    SELECT * FROM staged_matches
    WHERE tournament_id IS NULL OR tournament_id IN (SELECT tournament_id FROM staged_tournaments)
),
results AS (
    SELECT * FROM staged_results
    SEMI JOIN matches USING (match_id) SEMI JOIN participants USING (participant_id)
    QUALIFY count(*) OVER (PARTITION BY match_id, participant_id) = 1
),
dangling AS (
    SELECT * FROM results ANTI JOIN matches m ON m.match_id = next_match_id
    WHERE next_match_id IS NOT NULL
),
counts (table_name, input_rows, distinct_rows, accepted, links_cleared) AS (VALUES
    ('app_person', (SELECT count(*) FROM app_person), (SELECT count(*) FROM staged_persons),
        (SELECT count(*) FROM staged_persons), 0),
    ('app_role', (SELECT count(*) FROM app_role), (SELECT count(*) FROM staged_roles),
        (SELECT count(*) FROM roles), 0),
    ('app_school', (SELECT count(*) FROM app_school), (SELECT count(*) FROM staged_schools),
        (SELECT count(*) FROM staged_schools), 0),
    ('app_tournament', (SELECT count(*) FROM app_tournament),
        (SELECT count(*) FROM staged_tournaments), (SELECT count(*) FROM staged_tournaments), 0),
    ('app_participant', (SELECT count(*) FROM app_participant),
        (SELECT count(*) FROM staged_participants), (SELECT count(*) FROM participants), 0),
    ('app_match', (SELECT count(*) FROM app_match), (SELECT count(*) FROM staged_matches),
        (SELECT count(*) FROM matches), 0),
    ('app_participant_match', (SELECT count(*) FROM app_participant_match),
        (SELECT count(*) FROM staged_results), (SELECT count(*) FROM results),
        (SELECT count(*) FROM dangling))
)
SELECT table_name, input_rows, input_rows - distinct_rows AS repeats,
    distinct_rows - accepted AS rejected, accepted, links_cleared
FROM counts
