"""Operators for preparing text, web and vector data for language-model training."""
