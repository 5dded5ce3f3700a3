"""Exceptions that jobs raise explicitly, before modifying their target."""


class WarehouseError(Exception):
    """Base class for all exceptions in this package."""


class SchemaMismatchError(WarehouseError):
    """The input schema does not match the target model or table."""


class MissingTableError(WarehouseError):
    """A required table or snapshot has never been loaded."""


class UnreadableTimeError(WarehouseError):
    """A strict load found a non-missing timestamp string that cannot be parsed."""


class SourceConnectionError(WarehouseError):
    """The source database cannot be reached."""
