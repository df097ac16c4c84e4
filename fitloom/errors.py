"""Exceptions raised by Fitloom jobs."""


class InputError(ValueError):
    """Raised when the input is missing, empty or lacks required data."""


class TooLargeError(ValueError):
    """Raised when a model component, such as the list of classes, exceeds its size limit."""
