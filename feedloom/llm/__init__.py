"""Operators for building language-model training corpora from a ``documents`` table."""
