"""Training, explaining and applying risk models."""
