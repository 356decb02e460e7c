"""Lot-seasons and their feature families, computed from data available as of January."""
