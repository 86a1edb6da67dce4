"""Operators that turn text, web pages and conversations into language-model training data."""
