"""Exceptions that callers may want to handle separately from other invalid input."""


class EmptyInputError(ValueError):
    """Raised when there is no data to read or fit, so empty results never overwrite valid output."""


class ModelFolderError(ValueError):
    """Raised when a folder does not contain a complete, valid model."""
