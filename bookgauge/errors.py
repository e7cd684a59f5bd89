"""Exceptions that callers or operators are expected to handle."""


class BookgaugeError(Exception):
    """Base class for all bookgauge exceptions."""


class MissingColumnsError(BookgaugeError):
    """The source table is missing columns required by the extract schema."""


class MissingTableError(BookgaugeError):
    """A job requires a table that has not been written yet."""


class ForeignTableError(BookgaugeError):
    """The name is already used by a view, or by a table whose files an overwrite would delete."""


class ChecksFailedError(BookgaugeError):
    """Data quality checks found violations."""


class ScratchFolderError(BookgaugeError):
    """The session is not configured with a scratch directory accessible to all executors."""
