"""Operators that prepare text corpora for training language models: copies, quality, tokens, packing."""
