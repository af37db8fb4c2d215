"""Exceptions that callers can handle."""


class OutputExistsError(FileExistsError):
    """Raised when the output directory already exists. Jobs never overwrite existing output."""


class MalformedInputError(ValueError):
    """Raised in strict mode when input does not match the expected format."""
