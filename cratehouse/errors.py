"""Exceptions that abort a job."""


class ReconciliationError(RuntimeError):
    """Written data does not match its source, so it is not published."""


class TableNotReadyError(RuntimeError):
    """A table is missing, partially written or has not passed validation."""


def require_equal(check_name: str, actual: object, expected: object) -> None:
    """Raise :class:`ReconciliationError` if a control total differs from its expected value."""
    if actual != expected:
        raise ReconciliationError(f"{check_name}: found {actual}, expected {expected}")
