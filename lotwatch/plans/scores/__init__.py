"""Evaluate a log of scores from multiple models on held-out records, and derive alerts from it."""
