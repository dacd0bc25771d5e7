SELECT count(*) AS participants FROM corrected_variants
