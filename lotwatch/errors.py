"""Exception raised when a job's input fails validation."""


class Refused(ValueError):
    """The input data or settings failed validation; the message identifies the violated rule."""
