"""Structured Streaming jobs: landing published snapshot files as they
arrive and refreshing the baseline as rows land."""
