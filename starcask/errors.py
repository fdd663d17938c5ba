"""Exceptions that abort a load."""


class LoadError(Exception):
    """A load cannot continue. Previously published data is unaffected."""


class MalformedSourceError(LoadError):
    """A source does not match its declared schema or format."""


class DataQualityError(LoadError):
    """A strict load found rows that a non-strict load would quarantine or report."""


class WarehouseValidationError(LoadError):
    """Newly built tables failed validation and were not published."""


class WriteConflictError(LoadError):
    """A concurrent writer modified the store after this writer opened it."""
