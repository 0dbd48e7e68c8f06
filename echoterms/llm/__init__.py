"""Operators that clean, deduplicate, score and pack text for language-model training."""
