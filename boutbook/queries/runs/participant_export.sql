SELECT * FROM corrected_variants
