SELECT *, wt AS weight FROM normalized
