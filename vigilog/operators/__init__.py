"""DataFrame-to-DataFrame transforms; every one works on batch and streaming DataFrames alike."""
