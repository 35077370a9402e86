"""Operators that prepare text, vectors and dialogues as training data for language models."""
