"""Models trained on match results: winners, result types, wrestling styles and entity resolution."""
