"""Exceptions raised by Tidemark jobs."""


class TidemarkError(Exception):
    """Base class for the errors raised by this package."""


class ProfileNotFoundError(TidemarkError):
    """No valid training profile exists at the given path."""


class ModelNotFoundError(TidemarkError):
    """No valid model exists at the given path."""


class InputError(TidemarkError):
    """The input is missing, empty or in a format the job does not support."""


class TooLargeError(TidemarkError):
    """A table that must be small, such as a model's nodes or a list of columns, exceeds its size limit."""
