"""Operators for preparing and searching language-model training data."""
