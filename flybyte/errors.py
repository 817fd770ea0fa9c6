"""Exceptions raised by flybyte jobs."""


class EmptyBatchError(RuntimeError):
    """Raised when a run requires a non-empty batch but has no valid rows to store."""


class InvalidDateError(ValueError):
    """Raised when a value is not a valid date in YYYY-MM-DD format."""


class MissingClassError(ValueError):
    """Raised when the training data contains only one of the two classes."""


class MissingModelError(LookupError):
    """Raised when the registry has no model with the required role."""
