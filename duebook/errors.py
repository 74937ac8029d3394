"""Exceptions raised or handled by jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence


class DuebookError(Exception):
    """Base class for all errors raised by this library."""


class SchemaError(DuebookError):
    """An input has missing columns or type mismatches. Missing columns take precedence in the message."""

    def __init__(
        self,
        table: str,
        missing: Sequence[str] = (),
        mistyped: Mapping[str, str] | None = None,
    ):
        self.table = table
        self.missing = list(missing)
        self.mistyped = dict(mistyped or {})
        if self.missing:
            detail = f"lacks columns: {', '.join(self.missing)}"
        else:
            detail = "has mistyped columns: " + "; ".join(
                f"{col} ({reason})" for col, reason in self.mistyped.items()
            )
        super().__init__(f"{table} {detail}")


class UnreadableSourceError(DuebookError):
    """An input does not exist or its files are corrupt."""


class FanOutError(DuebookError):
    """The registry has duplicate records for a billed debtor, so the join would fan out ledger rows."""


class NoModelError(DuebookError):
    """The data is insufficient to train a model, or a directory contains no saved model."""

    def __init__(self, message: str, rows_used: int = 0, rows_dropped: int = 0):
        super().__init__(message)
        self.rows_used = rows_used
        self.rows_dropped = rows_dropped


class RejectedQueryError(DuebookError):
    """User-supplied SQL is not a single valid read-only query."""
