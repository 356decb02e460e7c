"""Build, refresh and validate the January risk dataset."""
