SELECT * FROM variants
