"""Exceptions for job failures that an operator can act on."""


class MarketloomError(Exception):
    """Base class for all marketloom exceptions."""


class LayoutError(MarketloomError):
    """A landed file does not match the layout its loader expects."""


class EmptyOutputError(MarketloomError):
    """A step produced no rows, so its previous output must not be overwritten."""


class MissingInputError(MarketloomError):
    """A step requires a table or dataset that has not been written."""


class DuplicateKeyError(MarketloomError):
    """A table contains conflicting rows with the same key."""


class PublicationError(MarketloomError):
    """An extract contains a column that must not be exported from the warehouse."""


class RefreshError(MarketloomError):
    """One or more steps of a refresh failed."""
