WITH texts AS (
    SELECT column_name, cell, cell.cleaned() AS clean
    FROM raw_matches UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        sex, div, w_first, w_last, w_school, l_first, l_last, l_school, wt, round, type, ot,
        type_notes, notes, source_ref
    ))
),
numbers AS (
    SELECT column_name, cell.unless_nan() AS cell
    FROM raw_matches UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        match_id, year, w_wrestler_id, l_wrestler_id, w_score, l_score, min, sec,
        w_seed, l_seed, mat
    ))
)
SELECT column_name, count(*) - count(cell) AS missing, count(*) FILTER (clean = '') AS blank,
    count(*) FILTER (clean <> cell) AS changed, count(DISTINCT cell) AS distinct_raw,
    count(DISTINCT clean) AS distinct_clean, max(length(cell))::INT AS max_length
FROM texts GROUP BY column_name
UNION ALL
SELECT column_name, count(*) - count(cell), 0, 0, count(DISTINCT cell), count(DISTINCT cell), NULL
FROM numbers GROUP BY column_name
