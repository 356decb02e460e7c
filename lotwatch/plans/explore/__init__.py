"""Exploratory analysis of the source tables before feature engineering."""
