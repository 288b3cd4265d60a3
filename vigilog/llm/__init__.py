"""Preparing language-model training data: duplicates, filters, mixing, tokenised files and packing."""
