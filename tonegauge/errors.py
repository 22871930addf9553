"""Exceptions raised by the jobs."""


class DataQualityError(ValueError):
    """A table is missing required data, or a result fails a data quality check."""


class FormatError(ValueError):
    """A table cannot be written in the requested format."""


class LocationError(ValueError):
    """An input has no location, or writing to an output would corrupt other data."""


class ConflictError(LocationError):
    """A concurrent writer modified the table after this writer read it."""
