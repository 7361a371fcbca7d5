"""Preparing text collections for language-model training."""
