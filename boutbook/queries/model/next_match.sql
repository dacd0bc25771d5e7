SELECT match_id, is_winner, name, (row_number() OVER path)::INT AS bout_number,
    lead(match_id) OVER path AS next_match_id
FROM sound_sides
WINDOW path AS (PARTITION BY sex, div, year, weight, name, school ORDER BY round_order, match_id)
