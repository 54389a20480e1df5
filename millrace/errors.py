"""Exception types that callers can handle separately."""


class MillraceError(Exception):
    """Base class for all errors raised by this library."""


class SourceError(MillraceError):
    """An input is missing or lacks a column declared in its schema."""


class OutputConflict(MillraceError):
    """An output contains data from another writer, so continuing would lose or duplicate records."""


class OutOfOrder(MillraceError):
    """Records arrived in an order that the job cannot process correctly."""


class NotReady(MillraceError):
    """No state has been saved yet. This is distinct from saved state that is empty."""


class StateUnreadable(MillraceError):
    """Saved state exists but is corrupt or belongs to another job."""
