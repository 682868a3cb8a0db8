"""Operators that prepare text, conversations and embeddings for language-model training."""
