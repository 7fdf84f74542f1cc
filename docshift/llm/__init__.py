"""Operators that prepare text corpora, conversations, pages and vectors for training language models."""
