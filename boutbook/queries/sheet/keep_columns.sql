SELECT * EXCLUDE (wt, mat, source_ref) FROM normalized
