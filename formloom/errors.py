"""Exceptions raised when a job rejects its input."""


class RegistryError(Exception):
    """Base class for all errors that this library raises explicitly."""


class SourceSchemaError(RegistryError):
    """Raised when a source does not match its declared schema or layout."""


class CheckFailed(RegistryError):
    """Raised when a data quality check fails in strict mode."""
