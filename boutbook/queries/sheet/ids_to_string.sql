-- DuckDB prints the shortest plain decimal for ids from 1e-4 to 1e15.
SELECT match_id, coalesce(w_wrestler_id::VARCHAR, 'nan') AS w_wrestler_id,
    coalesce(l_wrestler_id::VARCHAR, 'nan') AS l_wrestler_id
FROM normalized
