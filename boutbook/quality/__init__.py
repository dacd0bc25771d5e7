"""Data quality checks that detect errors in the sheet and the model, and suggest corrections."""
