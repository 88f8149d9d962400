"""Custom exceptions raised by jobs."""


class DataQualityError(ValueError):
    """Raised in strict mode for invalid input that would otherwise be quarantined."""
