SELECT * FROM spelling_map
