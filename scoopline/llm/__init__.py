"""Operators that prepare text, URLs, vectors and conversations for language-model training."""
