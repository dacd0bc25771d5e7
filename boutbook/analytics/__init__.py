"""Reports and ratings on wrestlers, schools and brackets."""
