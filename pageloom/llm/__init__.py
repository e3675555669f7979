"""Operators that prepare web text and embeddings as training data for language models."""
