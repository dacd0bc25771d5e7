"""DataFrame transforms that derive participants, the model and brackets from a results sheet."""
